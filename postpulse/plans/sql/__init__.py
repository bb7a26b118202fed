"""Reference SQL (DuckDB dialect) stating what the queries return.

``prepared_posts.sql`` defines the raw, parsed and processed posts and the
per-account aggregates as CTEs over the tables ``export_files``,
``post_rows`` and ``like_tiers``; each ``<query>.sql`` adds its final SELECT
(and, when it starts with a comma, more CTEs). ``{itemsets:NAME:BASKETS}``
expands ``frequent_itemsets.sql`` into CTE ``NAME`` over basket CTE
``BASKETS``. Files marked ``-- standalone`` read their own tables only.
Queries driven by the isolation forest's random draws have no SQL here.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

HERE = Path(__file__).parent
SHARED = ("prepared_posts", "frequent_itemsets")
_ITEMSETS = re.compile(r"\{itemsets:(\w+):(\w+)\}")


def _read(name: str) -> str:
    return (HERE / f"{name}.sql").read_text()


def _expand_itemsets(body: str) -> str:
    template = _read("frequent_itemsets")
    template = "\n".join(ln for ln in template.splitlines() if not ln.startswith("--"))

    def repl(m: re.Match) -> str:
        return ", " + template.replace("{p}", m.group(1)).replace("{baskets}", m.group(2)).rstrip()

    return _ITEMSETS.sub(repl, body)


def statement(name: str) -> str:
    """The complete SQL statement of query ``name``."""
    body = _read(name)
    if body.startswith("-- standalone"):
        return "WITH " + body.split("\n", 1)[1]
    base = "\n".join(ln for ln in _read("prepared_posts").splitlines() if not ln.startswith("--"))
    return "WITH RECURSIVE " + base.rstrip().rstrip(",") + "\n" + _expand_itemsets(body)


@cache
def names() -> tuple[str, ...]:
    return tuple(sorted(p.stem for p in HERE.glob("*.sql") if p.stem not in SHARED))


def oracle_statements() -> dict[str, str]:
    return {n: statement(n) for n in names()}
