"""Builders for small test corpora. All words, languages and documents are synthetic."""

import random
import re

from txn_risk.session import create_small_dataframe

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

SYLLABLES = {
    "aa": "ka ki ko ru ri ta to mi mo na".split(),
    "bb": "sch ein ber ung lich heit ver zu ß ä".split(),
    "cc": "eau oi que ment tion aux é è ç elle".split(),
}

# Column names that collide with the operators' intermediate columns, plus two that need quoting.
CONFLICTING_COLUMNS = "fingerprint component_id node rest row rows score sketch start length site doc_key has_text a.b c`d".split()


def make_random_text(rng: random.Random, num_words: int, lang: str = "aa") -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(spark, rows, num_partitions: int = 3):
    """Build a DataFrame from (doc_id, text), (doc_id, text, lang) or (doc_id, text, lang, source) tuples."""
    records = [
        dict(zip(("doc_id", "text", "lang", "source"), row), n_chars=len(row[1] or ""))
        for row in rows
    ]
    return create_small_dataframe(spark, records, DOCUMENTS_SCHEMA).repartition(
        num_partitions
    )


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, blank, short, irregularly spaced and very long texts."""
    mixed_whitespace = " A\tb\x0bc\x0cd\r\ne f  g\x1ch \x00 😀 É  "
    return [
        None,
        "",
        " \n\t",
        "One",
        "two Words",
        mixed_whitespace,
        "x" * 100_000,
        make_random_text(random.Random(0), 30_000, "cc"),
    ]


def with_conflicting_columns(df):
    return df.withColumns(
        {name: df[df.columns[0]].cast("string") for name in CONFLICTING_COLUMNS}
    )


def deduplicate_by_id(rows) -> dict[int, str]:
    """Drop null IDs and deduplicate (doc_id, text) rows by ID, matching the operators that require IDs."""
    return dict(
        sorted((doc_id, text or "") for doc_id, text, *_ in rows if doc_id is not None)
    )
