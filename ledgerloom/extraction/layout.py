"""Keywords and distance thresholds used to detect the tables in a statement."""

from dataclasses import dataclass

# Sentinel end coordinate for a page's last block and a header's last band.
PAGE_EDGE = 1e9
# A title applies to a page's first header only if it is positioned below this coordinate.
PAGE_START = -1.0


@dataclass(frozen=True)
class Layout:
    """Settings for one export format. Tokens are lower case, with е for ё; distances are in points."""

    # Maps header labels to column names. Narrow tables truncate the payee label.
    labels: tuple[tuple[str, str], ...] = (
        ("дата", "date"),
        ("контрагент", "payee"),
        ("контраге", "payee"),
        ("категория", "category"),
        ("описание", "description"),
        ("наличность", "envelope"),
        ("сумма", "amount"),
    )
    # A line that contains all of these tokens is a header.
    header_tokens: tuple[str, ...] = ("дата", "сумма")
    # Section kinds and the tokens their title line must contain. The first match takes precedence.
    titles: tuple[tuple[str, tuple[str, ...]], ...] = (
        ("expense", ("расход",)),
        ("income", ("доход",)),
        ("skip", ("перевод",)),
        ("skip", ("переводы",)),
        ("skip", ("продажа", "актива")),
    )
    # The keyword that marks a printed total.
    total_token: str = "итого"
    # A table's body starts more than this distance below its header.
    header_gap: float = 6.0
    # Maximum vertical distance between a word and the date that anchors its row.
    row_reach: float = 20.0

    @property
    def vocabulary(self) -> list[str]:
        """All distinct keywords of this format, sorted."""
        label_tokens = [token for token, _ in self.labels]
        title_tokens = [token for _, tokens in self.titles for token in tokens]
        return sorted(
            {*label_tokens, *self.header_tokens, *title_tokens, self.total_token}
        )


DEFAULT_LAYOUT = Layout()
