"""Small synthetic corpora for the tests, including many deliberate edge cases."""

from __future__ import annotations

import random
from functools import cache

import numpy as np
from hypothesis import strategies as st
from tokenizers import Tokenizer

from halfstar.llm.tokens import read_tokenizer

TEXTS = "doc_id BIGINT, text STRING"
DOCUMENTS = f"{TEXTS}, lang STRING, source STRING"
EMBEDDINGS = "vec_id BIGINT, embedding ARRAY<FLOAT>"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "Two  WORDS\v",
    "12 345 !!!",
    "It's 'twas we'Re they'll I'v 'r 'll'd !'s x'",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "e\N{COMBINING ACUTE ACCENT} É İstanbul ΟΔΟΣ ﬁn ½ 日本語 🎞️",
    "wide\N{NO-BREAK SPACE} \N{IDEOGRAPHIC SPACE}  gap\x1c \x85 \r\n\r\n end \0",
    "a" * 3000,
    "ab." * 700,
]
INVALID_VECTORS = [
    None,
    [],
    [0.0, -0.0],
    [1.0, None],
    [1.0, float("nan")],
    [float("-inf"), 1.0],
]

_FRAGMENTS = [
    *"abeilrstvdmAS'.,!1 \n",
    "  ",
    "ll",
    "the",
    "ing",
    "<|endoftext|>",
    *"é\N{NO-BREAK SPACE}İя",
]
edge_case_text_strategy = st.lists(
    st.sampled_from(_FRAGMENTS) | st.characters(codec="utf-8"), max_size=60
).map("".join)

SYLLABLES = {
    "aa": ["ka", "ki", "to", "mu", "ra", "no", "shi", "te"],
    "bb": ["ber", "gen", "sch", "ung", "ei", "ö", "ten", "ach"],
    "cc": ["да", "ни", "ко", "вер", "ло", "ст", "ра", "ми"],
}
# Synthetic placeholders for real insults.
INSULTS = ["zorblax", "grimfux", "plonkwit"]


def generate_text(rng: random.Random, language: str = "aa", n_words: int = 60) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 3)))
        for _ in range(n_words)
    )


def add_insults(rng: random.Random, text: str) -> str:
    return f"{rng.choice(INSULTS)} {text} {rng.choice(INSULTS).upper()}!"


@cache
def library(file_name: str) -> Tokenizer:
    return Tokenizer.from_str(read_tokenizer(file_name))


def reference_token_ids(file_name: str, text: str | None) -> list[int]:
    return library(file_name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def reference_component_labels(ids: np.ndarray, adjacency: np.ndarray) -> np.ndarray:
    labels = ids
    while (
        (min_labels := np.where(adjacency, labels, labels[:, None]).min(axis=1))
        < labels
    ).any():
        labels = np.minimum(labels, min_labels)
    return labels
