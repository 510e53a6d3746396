"""Small test corpora. All words and texts are synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = "doc_id long, text string"

# Names that collide with the operators' intermediate columns.
CONFLICTING_COLUMNS = [
    "row",
    "doc_key",
    "key",
    "owner",
    "spans",
    "node",
    "size",
    "count",
    "language",
    "a.b",
]


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed: int, n_words: int) -> str:
    """Generate random words whose n-grams are unlikely to recur with a different seed."""
    rng = random.Random(seed)
    syllables = [
        "ka",
        "lo",
        "mi",
        "ne",
        "su",
        "tra",
        "vé",
        "zö",
        "ri",
        "po",
        "an",
        "ul",
    ]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def make_edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge cases: nulls, empty and long texts, duplicate rows and IDs, special characters."""
    return [
        (-7, None),
        (-6, ""),
        (-5, " \t\r\n\x0b\x0c"),
        (-4, "one"),
        (-3, generate_text(901, 80)),
        (-3, generate_text(901, 80)),
        (-2, generate_text(902, 70)),
        (-2, generate_text(903, 70)),
        (None, generate_text(904, 60)),
        (None, None),
        (2**62, generate_text(905, 170_000)),
        (
            -1,
            "\x00 nul\x00\x00 no break 　 wide 😀 ▁marker <s> <|endoftext|> "
            + "x" * 300,
        ),
    ]


def add_conflicting_columns(rows: Iterable[Sequence]) -> tuple[str, list[tuple]]:
    schema = ", ".join(
        [DOCUMENTS_SCHEMA, *(f"`{name}` string" for name in CONFLICTING_COLUMNS)]
    )
    return schema, [(*row, *CONFLICTING_COLUMNS) for row in rows]


def load_sample_rows(
    folder: str, name: str = "documents", columns: Sequence[str] = ()
) -> list[tuple]:
    table = pq.read_table(
        f"{folder}/{name}.parquet", columns=list(columns or ["doc_id", "text"])
    )
    return list(zip(*table.to_pydict().values()))


def deduplicate_and_sort(rows: Iterable[tuple]) -> list[tuple]:
    """Return the distinct rows sorted by ID, with nulls last."""
    return sorted(
        set(rows), key=lambda row: (row[0] is None, row[0] or 0, row[1] or "")
    )
