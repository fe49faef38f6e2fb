"""Shared fixtures for the corpus tests."""

import pytest
import tiktoken

from waybill.llm.bpe import BpeTokenizer, read_ranks
from waybill.llm.pre_tokens import SPLIT_PATTERN
from waybill.llm.rows import MAX_BROADCAST_ROWS_SETTING
from waybill.operators.skew import MIN_CHUNK_ROWS_SETTING


@pytest.fixture(scope="session")
def crowded(spark):
    """Return a session with broadcast joins disabled and a low hot-key threshold."""
    session = spark.newSession()
    session.conf.set(MAX_BROADCAST_ROWS_SETTING, -1)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set(MIN_CHUNK_ROWS_SETTING, 20)
    return session


@pytest.fixture(scope="session")
def byte_pairs(spark):
    return BpeTokenizer(spark, read_ranks())


@pytest.fixture(scope="session")
def tiktoken_encoding():
    ranks = {token: rank for rank, token in enumerate(read_ranks())}
    return tiktoken.Encoding(
        "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
