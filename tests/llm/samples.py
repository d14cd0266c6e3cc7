"""Synthetic text data for tests."""

from random import Random

from pyspark.sql import functions as F

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo zu mé ßo".split()
_STOP_WORDS = "the of and to in is it a".split()


def generate_prose(seed: int, n_words: int) -> str:
    """Generate sentences of synthetic words. Texts from different seeds have no passages in common."""
    rng = Random(seed)

    def generate_word() -> str:
        content_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_STOP_WORDS) if rng.random() < 0.3 else content_word

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [30, 2, 3, 1])[0]
        for _ in range(n_words)
    ).strip()


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls, blanks, duplicates (rows, IDs and texts), multibyte characters and very long text."""
    duplicate_text = generate_prose(1, 120)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "One"),
        (5, duplicate_text),
        (6, duplicate_text),
        (7, generate_prose(2, 90)),
        (7, generate_prose(2, 90)),
        (8, generate_prose(3, 70)),
        (8, generate_prose(4, 70)),
        (None, generate_prose(5, 80)),
        (None, None),
        (
            -(2**63),
            "İstanbul ΟΔΟΣ 東京\N{NO-BREAK SPACE}😀 e\N{COMBINING ACUTE ACCENT} \x00\x1c ﬁn",
        ),
        (2**63 - 1, generate_prose(6, 60_000)),
    ]


# Column names that operators use internally or that require quoting.
_CONFLICTING_COLUMNS = (
    "key",
    "value",
    "row",
    "owner",
    "content",
    "rank",
    "host",
    "count",
    "_route",
    "_salt",
    "a.b",
    "we`ird name",
)


def with_conflicting_columns(df, *extra_columns):
    """Add columns likely to cause name collisions, each populated with its own name."""
    return df.withColumns(
        {name: F.lit(name) for name in (*_CONFLICTING_COLUMNS, *extra_columns)}
    )


def assert_conflicting_columns_preserved(df) -> None:
    assert len(df.columns) == len({name.lower() for name in df.columns})
    table = df.toArrow()
    assert table.num_rows and all(
        table[name].unique().to_pylist() == [name] for name in _CONFLICTING_COLUMNS
    )
