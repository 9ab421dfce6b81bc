"""Small test corpora. All words and documents are synthetic."""

import random
import re

DOCUMENTS_SCHEMA = "doc_id long, text string"
EDGE_CASE_TEXTS = [None, "", " \t\r\n", "one", "two words", "\x00 nul\xa0byte 🌲   İß"]


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(seed, size, syllables="ta ne ri so lu ka mi po de vu ba go"):
    """Return ``size`` synthetic words built from random syllables."""
    rng = random.Random(seed)
    syllable_list = syllables.split()
    return [
        "".join(rng.choices(syllable_list, k=rng.randint(1, 4))) for _ in range(size)
    ]


def generate_sentence(seed, size, **options):
    return " ".join(generate_words(seed, size, **options))


def replace_random_words(words, seed, num_edits):
    """Return a copy of ``words`` with ``num_edits`` substitutions at random positions."""
    rng = random.Random(seed)
    edited_words = list(words)
    for i in range(num_edits):
        edited_words[rng.randrange(len(edited_words))] = f"edit{seed}x{i}"
    return edited_words


def documents(spark, texts):
    return spark.createDataFrame(list(enumerate(texts)), DOCUMENTS_SCHEMA)


def with_clashing_columns(df, *names):
    return df.selectExpr("*", *(f"'clash' AS {name}" for name in names))


def collect_by_id(df, key="doc_id"):
    return {row[key]: row for row in df.collect()}


def assert_gradients_match_finite_differences(network, *batch):
    """Check the largest-magnitude gradient entry of each weight array against central differences."""
    network.weights = {
        name: values.astype(float) for name, values in network.weights.items()
    }
    for name, gradient in network.loss_and_gradients(*batch)[1].items():
        index = abs(gradient).argmax()
        flat_weights = network.weights[name].reshape(-1)
        losses = []
        for delta in (1e-6, -2e-6, 1e-6):
            flat_weights[index] += delta
            losses.append(network.loss_and_gradients(*batch)[0])
        assert gradient.flat[index] != 0
        assert (
            abs((losses[0] - losses[1]) / 2e-6 / gradient.flat[index] - 1) < 1e-3
        ), name
