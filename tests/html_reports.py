"""Render tester-style HTML reports for tests (all content is made up for the tests)."""

from __future__ import annotations

import html

HEADER_CELLS = {
    0: {1: "USDJPY"},
    1: {1: "1時間足(H1)  2020.12.30 00:00 - 2021.02.02 23:00 (2020.12.30 - 2021.02.03)"},
    2: {1: "全ティック"},
    3: {1: "Fast=5; Slow=20; "},
    5: {1: "1576", 3: "250000", 5: "90.00%"},
    6: {1: "n/a"},
    8: {1: "1,000,000.00", 5: "3"},
    9: {1: "7500.00", 3: "12000.00", 5: "-4500.00"},
    10: {1: "2.67", 3: "750.00"},
    11: {1: "1200.00", 3: "3100.00 (0.31%)"},
    13: {1: "10", 3: "4 (25.00%)", 5: "6 (83.33%)"},
    14: {2: "6 (60.00%)", 4: "4 (40.00%)"},
    15: {2: "5000.00", 4: "-2100.00"},
    16: {2: "2000.00", 4: "-1125.00"},
    17: {2: "3 (8000.00)", 4: "2 (-3000.00)"},
    19: {2: "2", 4: "1"},
}


def _row(cells: list[str], upper: bool, title: str | None = None, quoted: bool = True) -> str:
    td, tr = ("TD", "TR") if upper else ("td", "tr")
    parts = []
    for i, c in enumerate(cells):
        attr = ""
        if i == 0 and title is not None:
            value = html.escape(title, quote=True)
            attr = f' title="{value}"' if quoted else f" title={value.replace(' ', '&#32;')}"
        parts.append(f"<{td}{attr}>{html.escape(c, quote=False)}</{td}>")
    return f"<{tr} align=right>{''.join(parts)}</{tr}>"


def header_table(cells_by_row: dict[int, dict[int, str]], n_rows: int = 20, upper: bool = False) -> str:
    tag = "TABLE" if upper else "table"
    rows = []
    for r in range(n_rows):
        row = cells_by_row.get(r, {})
        width = max(row) + 1 if row else 2
        rows.append(_row([row.get(c, f"label{r}_{c}") for c in range(width)], upper))
    return f"<{tag} width=820 border=0>\n" + "\n".join(rows) + f"\n</{tag}>"


def detail_table(rows: list[list[str]], titles: list[str | None] | None = None, upper: bool = False,
                 heading: list[str] | None = None) -> str:
    tag = "TABLE" if upper else "table"
    out = [_row(heading or ["#", "Time", "Type"], upper)]
    for i, cells in enumerate(rows):
        out.append(_row(cells, upper, title=None if titles is None else titles[i]))
    return f"<{tag} width=820 border=0>\n" + "\n".join(out) + f"\n</{tag}>"


def document(*tables: str, title: str = "Strategy Tester") -> str:
    return f"<html>\n<head>\n<title>{title}</title>\n</head>\n<body>\n" + "\n".join(tables) + "\n</body></html>\n"
