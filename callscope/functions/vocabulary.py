"""The dialler's reference vocabulary: disposition terms, null tokens, header
aliases, campaign folders and month folder names.

The vocabulary is a fixed reference table of a few dozen rows that does not
grow with the call data. It is read once, its size checked, and its terms are
turned into literal expressions (``isin``, ``contains``, ``map`` lookups) so
that every row-level decision stays a native, code-generated expression.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A vocabulary larger than this is not a reference table; refuse to inline it.
MAX_VOCABULARY_ROWS = 10_000

CANONICAL_COLUMNS = (
    "numero",
    "mailing",
    "operador",
    "texto_integracao",
    "finalizado",
    "status",
    "classificacao",
    "subclassificacao",
    "data_ligacao",
)

# Portuguese month names, as folder names are matched in lower case, with the
# month number each stands for ("marco" is the unaccented spelling of March).
MONTH_NUMBERS = {
    "janeiro": 1,
    "fevereiro": 2,
    "marco": 3,
    "março": 3,
    "abril": 4,
    "maio": 5,
    "junho": 6,
    "julho": 7,
    "agosto": 8,
    "setembro": 9,
    "outubro": 10,
    "novembro": 11,
    "dezembro": 12,
}


@dataclass(frozen=True)
class Vocabulary:
    positive: tuple[str, ...] = ()
    follow_up: tuple[str, ...] = ()
    unclassified: tuple[str, ...] = ()
    null_tokens: tuple[str, ...] = ()
    header_aliases: dict[str, str] = field(default_factory=dict)
    campaign_folders: dict[str, str] = field(default_factory=dict)
    month_folders: tuple[str, ...] = ()

    @property
    def campaigns(self) -> tuple[str, ...]:
        """Every campaign that a folder stands for, in the vocabulary's order."""
        return tuple(dict.fromkeys(self.campaign_folders.values()))

    def without_positive(self, excluded: tuple[str, ...]) -> "Vocabulary":
        """A copy whose positive terms leave out ``excluded`` (e.g. 'PRODUTIVA')."""
        keep = tuple(t for t in self.positive if t not in set(excluded))
        return Vocabulary(keep, self.follow_up, self.unclassified, self.null_tokens,
                          dict(self.header_aliases), dict(self.campaign_folders),
                          self.month_folders)

    # Literal lookup maps, evaluated inside the JVM.
    def alias_map(self) -> Column:
        return _literal_map(self.header_aliases)

    def campaign_map(self) -> Column:
        return _literal_map(self.campaign_folders)

    def month_number_map(self) -> Column:
        months = {m: MONTH_NUMBERS[m] for m in self.month_folders if m in MONTH_NUMBERS}
        return _literal_map(months)


def _literal_map(d: dict) -> Column:
    if not d:
        return F.create_map().cast("map<string,string>")
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(v)) for k, v in sorted(d.items())))


def read_vocabulary(vocabulary: DataFrame) -> Vocabulary:
    """Collect the (small, fixed) vocabulary table after checking its size."""
    rows = (
        vocabulary.select("term_id", "kind", "term", "maps_to")
        .limit(MAX_VOCABULARY_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_VOCABULARY_ROWS:
        raise ValueError(
            f"dialer vocabulary has more than {MAX_VOCABULARY_ROWS} rows; it is not a reference table"
        )
    rows = sorted(rows, key=lambda r: r["term_id"])
    by_kind: dict[str, list] = {}
    for r in rows:
        by_kind.setdefault(r["kind"], []).append(r)

    def terms(kind: str) -> tuple[str, ...]:
        return tuple(r["term"] for r in by_kind.get(kind, []))

    def mapping(kind: str) -> dict[str, str]:
        return {r["term"]: r["maps_to"] for r in by_kind.get(kind, [])}

    return Vocabulary(
        positive=terms("positive"),
        follow_up=terms("follow_up"),
        unclassified=terms("unclassified"),
        null_tokens=terms("null_token"),
        header_aliases=mapping("header_alias"),
        campaign_folders=mapping("campaign_folder"),
        month_folders=terms("month_folder"),
    )
