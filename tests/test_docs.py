import re
from pathlib import Path

from ledgerloom.queries.index import all_queries


def test_catalogue_lists_every_query():
    _, _, sections = (
        (Path(__file__).parents[1] / "docs" / "queries.md")
        .read_text(encoding="utf-8")
        .partition("\n## ")
    )
    assert re.findall(r"^\| `(\w+)` \|", sections, re.MULTILINE) == list(all_queries())
