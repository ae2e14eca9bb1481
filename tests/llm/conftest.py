import base64

import pytest
import tiktoken

from offerprep.llm.bpe import SPLIT_PATTERN
from offerprep.llm.queries import BYTE_VOCABULARY
from offerprep.llm.tokenizing import vocabulary_file
from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark):
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus") / "empty")
    documents(spark, []).write.parquet(path)
    return spark.read.parquet(path)


@pytest.fixture(scope="session")
def library_encoding():
    def load_encoding(name: str = BYTE_VOCABULARY) -> tiktoken.Encoding:
        lines = map(bytes.split, vocabulary_file(name).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        return tiktoken.Encoding(
            name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    return load_encoding
