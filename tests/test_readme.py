"""Check that the README examples run as written."""

import re
from pathlib import Path

import pytest

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")
EXAMPLES = re.findall(r"```python\n(.*?)```", README, re.DOTALL)


@pytest.mark.parametrize("example", EXAMPLES, ids=range(len(EXAMPLES)))
def test_readme_example_prints_table(spark, small, capsys, example):
    exec(example, {"spark": spark, "folder": small})
    assert "+--" in capsys.readouterr().out
