"""Small test corpora. All texts and words are synthetic."""

import random
from collections.abc import Iterable, Sequence
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from starsift.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from starsift.llm.tokens import get_tokenizer_path
from tests.support import create_df

TOKENIZERS = [BYTE_TOKENIZER, WORD_TOKENIZER]

SYLLABLES = ("ta", "ri", "mon", "el", "su", "ka", "ver", "in", "do", "lu", "ße", "né")

INSULTS = ("blorg", "snarfhead", "zibbler", "quaggy", "wumpus")

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "one",
    "It's 'll'l 're'r we'VE  x\n\n y  z   　w\x1c \x85q ",
    "<|endoftext|>a <|endoftext|><|endoftext|> b<|startoftext|>.<|endoftext|",
    "Café ΟΔΟΣ. İstanbul, 日本語のテキスト。😀👍🏽 a.́b \x00 12,345.6",
    " " + "a" * 3001,
    "-" * 1500 + "=" * 333,
    "same text in two rows",
    "same text in two rows",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """a b block component component_id copies copy count draw group ids key kept label
    length list n_links n_tokens node offset position rank rate row score size start tie
    word""".split()
)


def generate_text(
    seed: int, num_words: int, syllables: Sequence[str] = SYLLABLES
) -> str:
    """Generate sentences of synthetic words, sampling earlier entries of ``syllables`` more often."""
    rng = random.Random(seed)
    weights = [1 / (rank + 1) for rank in range(len(syllables))]
    return " ".join(
        "".join(rng.choices(syllables, weights, k=rng.randint(1, 3)))
        + "." * (rng.random() < 0.1)
        for _ in range(num_words)
    )


def add_insults(text: str, seed: int) -> str:
    """Insert four insults into ``text`` at random positions."""
    rng, words = random.Random(seed), text.split(" ")
    for insult in rng.choices(INSULTS, k=4):
        words.insert(rng.randrange(len(words)), insult)
    return " ".join(words)


def degrade_text(text: str, seed: int) -> str:
    """Return a low-quality version of ``text``: symbol noise, all caps or menu-style separators."""
    return [
        text.replace(" ", "#@# "),
        text.upper().replace(" ", "!! "),
        text.replace(" ", " | "),
    ][seed % 3]


def edge_case_rows() -> list[tuple[int | None, str | None]]:
    """Return edge-case texts, a very long text, null and extreme ids, and a duplicate id and row."""
    rows = list(enumerate([*EDGE_CASE_TEXTS, generate_text(0, 30_000)]))
    id_edge_cases = [
        (None, "no id"),
        (None, None),
        (-(2**63), "lowest"),
        (2**63 - 1, "highest"),
    ]
    return [*rows, *id_edge_cases, (3, "another text with that id"), rows[4]]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 2
) -> DataFrame:
    return create_df(spark, rows, "doc_id long, text string").coalesce(num_partitions)


def create_embeddings_df(
    spark: SparkSession, rows: Iterable[tuple], element_type: str = "float"
) -> DataFrame:
    return create_df(
        spark, rows, f"vec_id long, embedding array<{element_type}>"
    ).coalesce(2)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("clash") for name in CONFLICTING_COLUMN_NAMES})


@cache
def library_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(get_tokenizer_path(name))


def reference_token_ids(name: str, text: str | None) -> list[int]:
    return library_tokenizer(name).encode(text or "", add_special_tokens=False).ids


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    parents = {node: node for node in nodes}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for a, b in edges:
        low, high = sorted([find_root(a), find_root(b)])
        parents[high] = low
    return {node: find_root(node) for node in parents}
