"""Tests for column expressions and scalar helpers."""

import math
from datetime import date

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from statloom.functions import numbers, strings
from statloom.functions.dates import month_start
from statloom.functions.distributions import critical_value, p_value, two_sided_p_value
from statloom.functions.expressions import case_when, column, constant, if_else, is_in
from statloom.functions.names import clean_name, unique_names
from statloom.functions.randomness import poisson_count, uniform
from statloom.plans.episodes.features import TITLE_NOISE_PATTERN


@pytest.fixture
def check(table):
    """Return a helper that asserts a column function maps each dict key to its value."""

    def assert_cases(function, cases, data_type="string"):
        rows = (
            table(f"x {data_type}", [[value] for value in cases])
            .select(function("x"))
            .collect()
        )
        assert [row[0] for row in rows] == list(cases.values())

    return assert_cases


def test_words_tokenizes_unicode_and_keeps_inner_apostrophes(check):
    cases = {
        "Don't re-read Ada’s CAFÉ, 3.5!": [
            "don't",
            "re",
            "read",
            "ada’s",
            "café",
            "3",
            "5",
        ],
        "'tis a''b c_d é слово": ["tis", "a", "b", "c_d", "é", "слово"],
        " ... ": [],
        None: None,
    }
    check(strings.words, cases)


def test_very_long_word_is_a_single_token(check):
    word = "a'" * 50_000 + "a"
    check(strings.words, {word: [word]})


def test_whitespace_includes_tabs_and_non_breaking_spaces(check):
    check(strings.squish, {"\t a  b \n": "a b", " ": "", None: None})
    check(strings.strip, {" a  b\t\n": "a  b", " \t": ""})


def test_normalize_key_removes_title_noise_in_a_single_pass(check):
    cases = {
        "The Grand Café (Part 2)": "gr café",
        "the grand $5 part 2: it's": "gr $  its",
        "a.nd": "and",
        "٣!": "",
        None: None,
    }
    check(lambda x: strings.normalize_key(x, TITLE_NOISE_PATTERN), cases)


def test_snake_case(check):
    check(
        strings.snake_case, {"Noodles (dry)": "noodles_dry", "Game & Fowl": "game_fowl"}
    )


def test_extract_number_returns_first_number(check):
    cases = {
        "Width 3ft": 3,
        "3x3": 3,
        "$1,234.5": 1234.5,
        "-2.5m": -2.5,
        ".5": 0.5,
        "10-12": 10,
    }
    check(
        numbers.extract_number,
        cases | {"1,,2": 1, "1e3": 1, "7.": 7, "none": None, "": None},
    )


def test_to_number_parses_only_plain_decimals(check):
    cases = {"03": 3, " 3 ": 3, "-1.5": -1.5, "+2": 2}
    check(
        numbers.to_number,
        cases | dict.fromkeys(["3d", "NaN", "1e3", "special", "3\n", ""]),
    )


def test_undefined_arithmetic_returns_null(check):
    null_cases = dict.fromkeys([math.nan, math.inf, -math.inf, None])
    check(numbers.finite, {1.5: 1.5} | null_cases, "double")
    check(numbers.log_scale, {100.0: 2, 0.0: None, -1.0: None} | null_cases, "double")
    check(
        lambda x: numbers.ratio(lit(1), x),
        {4.0: 0.25, 0.0: None} | null_cases,
        "double",
    )


def test_month_start_returns_null_for_invalid_month(check):
    cases = {2: date(2015, 2, 1), 0: None, 13: None, None: None}
    check(lambda x: month_start(lit(2015), x), cases, "int")


def test_conditional_expressions_differ_in_null_handling(check):
    check(
        lambda x: case_when((column(x) > 0, "a"), default="b"),
        {1: "a", None: "b"},
        "int",
    )
    check(
        lambda x: if_else(column(x) > 0, "a", "b"), {1: "a", 0: "b", None: None}, "int"
    )
    check(lambda x: ~is_in(x, [1, 2]), {1: False, 3: True, None: True}, "int")


def test_constants_and_column_names_preserve_special_characters(spark):
    texts = ["it's", 'a "b"', "back\\slash", "${x}", "𝔳\n"]
    df = spark.range(1).select(constant(texts, "array<string>").alias("a.b`c"))
    assert df.select(column("a.b`c")).first()[0] == texts


def test_clean_name():
    names = ["Malt and malt products", "Hops (dry)", "2nd Café", "O'Dell McAdam", "!"]
    expected = ["malt_and_malt_products", "hops_dry", "x2nd_cafe", "odell_mc_adam", "x"]
    assert list(map(clean_name, names)) == expected


@given(st.lists(st.text(alphabet="aA _2é!", max_size=4)))
def test_unique_names_never_collide(names):
    result = unique_names(names, taken=["A"])
    assert len({*result, "a"}) == len(names) + 1
    assert all(name.isidentifier() for name in result)


def test_random_streams_are_uniform_and_independent(spark):
    first = uniform(1, "one", "id")
    second = uniform(1, "two", "id")
    samples = spark.range(50_000).select(first, second, poisson_count(first))
    a, b, counts = samples.toPandas().T.values
    assert np.histogram(a, 10, (0, 1))[0] == pytest.approx(5000, rel=0.06)
    assert abs(np.corrcoef(a, b)[0, 1]) < 0.02
    assert (counts.mean(), counts.var()) == pytest.approx((1, 1), abs=0.03)


@given(st.floats(1e-6, 1e3))
def test_p_values_match_closed_forms_for_one_and_two_degrees_of_freedom(t):
    assert two_sided_p_value(t, 1) == pytest.approx(
        1 - 2 * math.atan(t) / math.pi, rel=1e-9
    )
    assert two_sided_p_value(-t, 2) == pytest.approx(
        1 - t / math.sqrt(2 + t * t), rel=1e-8
    )


@pytest.mark.parametrize("degrees", [10, 1000, 900_000, 1_100_000])
@pytest.mark.parametrize("t", [0.5, 1.7, 1.8, 5.0])
def test_p_values_match_integrated_t_density(degrees, t):
    x = np.linspace(t, t + 200, 2_000_001)
    log_gamma_ratio = math.lgamma((degrees + 1) / 2) - math.lgamma(degrees / 2)
    density = np.exp(log_gamma_ratio - (degrees + 1) / 2 * np.log1p(x * x / degrees))
    expected = 2 * np.trapezoid(density, x) / math.sqrt(degrees * math.pi)
    assert two_sided_p_value(t, degrees) == pytest.approx(expected, rel=1e-7)


def test_critical_values_and_reported_p_values():
    values = [critical_value(0.95, degrees) for degrees in (1, 10, math.inf)]
    assert values == pytest.approx(
        [12.7062047362, 2.2281388520, 1.9599639845], rel=1e-9
    )
    assert (p_value(0.0, 5), p_value(7.0)) == (1, 0)
    assert math.isnan(p_value(1.0, 0))
