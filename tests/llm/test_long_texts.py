"""Single very long texts take little time and memory; the texts are made up."""

import random
import re
import time
import tracemalloc

import numpy as np
import pytest

from feedlake.llm import private, quality
from feedlake.llm.tokens import HELD_CHARACTERS, Encoded, tokenizer_file

MB = 1_000_000


def cost(run):
    """Seconds and MB, measured apart since tracing slows the run."""
    start = time.process_time()
    run()
    seconds = time.process_time() - start
    tracemalloc.start()
    run()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    return seconds, peak / MB


@pytest.mark.parametrize("text", ["a dot b" + " " * MB, "a dot b " + "1" * MB, "a dot b " + "[ " * (MB // 2), "1.2.3." * (MB // 6)],
                         ids=["blanks", "digits", "brackets", "dots"])
def test_personal_data_in_long_runs(text):
    seconds, peak = cost(lambda: private.personal_spans(text))
    assert seconds < 10 and peak < 200  # a quadratic search takes hours


def test_addresses_are_those_of_the_plain_pattern():
    rng, plain = random.Random(3), re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
    for _ in range(5000):
        text = "".join(rng.choices(["1", "22", "250", ".", "..", " ", "a", "0.0"], k=rng.randint(1, 20)))
        assert [m.span() for m in private.IP.finditer(text)] == [m.span() for m in plain.finditer(text)]


def field_weights():
    rng = np.random.default_rng(1)
    return quality.LineField(rng.normal(size=3 * quality.OWN_FEATURES + 1), np.array([1.2, 0.7]), 3.0, -1.0)


def test_quality_of_a_million_lines():
    model = field_weights()
    seconds, peak = cost(lambda: model.score([b"\n" * MB]))
    assert seconds < 10 and peak < 200


def test_quality_is_the_exact_marginal():
    """Against the sum over every way to label the lines."""
    model = field_weights()
    for text in (b"", b"one", b"A line | here\n\nA line | here\n42 42 42", b"x\nx\nx\nyy YY\n.\n"):
        lines = text.split(b"\n")
        own = np.array([quality.line_features(a, b) for a, b in zip(lines, [b"", *lines])])
        none = np.zeros((1, quality.OWN_FEATURES))
        features = np.hstack([np.ones((len(own), 1)), own, np.vstack([none, own[:-1]]), np.vstack([own[1:], none])])
        odds, total, good = features @ model.unary, 0.0, np.zeros(len(lines))
        for labelling in range(2 ** len(lines)):
            y = np.array([labelling >> i & 1 for i in range(len(lines))])
            weight = np.exp(odds @ y + model.stay[0] * ((y[1:] == 0) & (y[:-1] == 0)).sum() + model.stay[1] * (y[1:] & y[:-1]).sum())
            total, good = total + weight, good + weight * y
        length = np.array([len(x) + 1 for x in lines])
        share = (good / total * length).sum() / length.sum()
        assert model.score([b"other", text])[1] == pytest.approx(1 / (1 + np.exp(-(3 * share - 1))))


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_long_words_are_not_held(name):
    encoded = Encoded(tokenizer_file(name), len, "test")
    words = ["ab" * (MB // 2), "7" * MB, "plain", "x" * 100 + ".\n" + "y" * 100]
    text = " ".join(words)
    parts = encoded.parts(text.encode())
    held = encoded.learn(set(parts))
    assert sum(held[p] for p in parts) == len(encoded.tokenizer.encode(text, add_special_tokens=False).ids)
    encoded.learn({"next"})
    assert max(map(len, encoded.held)) <= HELD_CHARACTERS
