"""Text generators and small DataFrames for tests. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession

from roadpace import workspace

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

_SYLLABLES = {
    "en": "th er on an re he in ed nd ha".split(),
    "de": "sch ung keit ein ver ich äu ge zu pf".split(),
    "ru": "ко ст на ли ен ов то ра ны за".split(),
}
_COMMON_WORDS = {
    "en": "the of and to in is".split(),
    "de": "der die und das von mit".split(),
    "ru": "и в не на что он".split(),
}


def prose(seed: int, n_words: int, lang: str = "en") -> str:
    """Generate synthetic sentences in which about a third of the words are stop words of `lang`."""
    rng = random.Random(f"{lang}{seed}")
    words = [
        (
            rng.choice(_COMMON_WORDS[lang])
            if rng.random() < 0.35
            else "".join(rng.choices(_SYLLABLES[lang], k=rng.randint(2, 4)))
        )
        for _ in range(n_words)
    ]
    return " ".join(
        word + "." if i % 12 == 11 else word.capitalize() if i % 12 == 0 else word
        for i, word in enumerate(words)
    )


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(50)}"
    return " ".join(words)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_df(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str,
    extra_columns: Sequence[str] = (),
) -> DataFrame:
    """Create a DataFrame from `rows`, adding a string column per name in `extra_columns` to test name collisions."""
    extended_rows = [(*row, *["extra"] * len(extra_columns)) for row in rows]
    return workspace.create_local_df(
        spark,
        extended_rows,
        ", ".join([schema, *(f"`{name}` string" for name in extra_columns)]),
    ).coalesce(2)


def smallest_linked(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each id to the smallest id in its connected component, using naive set merging."""
    components = {node: {node} for node in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
