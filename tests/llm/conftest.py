import os

import pytest
from tokenizers import Tokenizer

from alertsift.llm.plans import TOKENIZER_FILE, read_vocabulary
from alertsift.operators import skew
from alertsift.session import overriding


@pytest.fixture(scope="session")
def docs_of(frame):
    """Return a factory, ``docs_of(*texts)``, that builds a documents DataFrame with each text's index as its id."""
    return lambda *texts: frame("doc_id long, text string", *enumerate(texts))


@pytest.fixture(scope="session")
def vocabulary():
    return read_vocabulary()


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes a text to reference token ids using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture
def as_if_large(spark, monkeypatch):
    """Simulate large inputs: disable size-based broadcasts and partition coalescing, and salt hot keys."""
    monkeypatch.setattr(skew, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(skew, "HEAVY_ROWS", 10)
    monkeypatch.setattr(skew, "PROBE_FRACTION", 0.5)
    settings = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "4",
    }
    with overriding(spark, settings):
        yield
