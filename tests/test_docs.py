import re
from pathlib import Path

from reelmart.cli import COMMANDS
from reelmart.queries.catalog import discover_queries

ROOT = Path(__file__).parents[1]


def test_query_docs_are_up_to_date():
    documented = re.findall(
        r"^\| `(\w+)` \| (.+) \|$",
        (ROOT / "docs" / "queries.md").read_text(),
        re.MULTILINE,
    )
    assert documented == [
        (name, query.__doc__.splitlines()[0])
        for name, query in discover_queries().items()
    ]


def test_readme_lists_every_command():
    readme = (ROOT / "README.md").read_text()
    assert [name for name in COMMANDS if f"`{name}`" not in readme] == []
