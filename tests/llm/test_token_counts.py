import random
from collections import Counter
from urllib.parse import unquote

import numpy as np
import pytest

from forgelake.llm.token_counts import count_document_tokens, list_token_files
from forgelake.sources.tables import create_local_df
from tests.support.compare import to_multiset

EOS_TOKEN_ID = 2


def iter_expected_chunks(ids):
    start = index = 0
    for position, token in enumerate(ids):
        if token == EOS_TOKEN_ID:
            yield index, start, position - start, True
            start, index = position + 1, index + 1
    if start < len(ids):
        yield index, start, len(ids) - start, False


@pytest.mark.parametrize(
    ("id_type", "block_tokens"), [("<u2", 1), ("<u2", 16), (">u4", 1 << 20)]
)
def test_token_counts_match_sequential_scan(spark, tmp_path, id_type, block_tokens):
    # Synthetic token IDs. A read misaligned by one byte would decode 512 and 0 as an EOS token.
    ids_by_file = {
        "random": random.Random(1).choices(
            [EOS_TOKEN_ID, 0, 512, 9], [1, 3, 3, 3], k=400
        ),
        "long": [9] * 300 + [EOS_TOKEN_ID] + [9] * 100,
        "only ends": [EOS_TOKEN_ID] * 33,
        "no_end": [9] * 32,
        "empty": [],
    }
    for name, ids in ids_by_file.items():
        (tmp_path / name).write_bytes(np.array(ids, id_type).tobytes() + b"\2")
    files_df = list_token_files(spark, str(tmp_path))
    actual = count_document_tokens(
        files_df, EOS_TOKEN_ID, id_type, block_tokens
    ).collect()
    assert Counter(
        (unquote(row.path).split("/")[-1], *row[1:]) for row in actual
    ) == Counter(
        (name, *document)
        for name, ids in ids_by_file.items()
        for document in iter_expected_chunks(ids)
    )


def test_ignores_duplicate_and_null_file_entries(spark, tmp_path):
    path = str(tmp_path / "tokens")
    np.array([5, 6, EOS_TOKEN_ID], "<u2").tofile(path)
    entries = [(path, 6, 0), (path, 6, 1), (None, 6, 2), ("gone", None, 3)]
    files_df = create_local_df(spark, entries, "path string, length bigint, block int")
    assert to_multiset(count_document_tokens(files_df, EOS_TOKEN_ID)) == {
        (path, 0, 0, 2, True): 1
    }
    assert count_document_tokens(files_df.limit(0), EOS_TOKEN_ID).count() == 0


def test_truncated_file_raises_error(spark, tmp_path):
    (tmp_path / "tokens").write_bytes(bytes(4))
    files_df = create_local_df(
        spark, [(str(tmp_path / "tokens"), 8)], "path string, length bigint"
    )
    with pytest.raises(Exception, match="shorter than its listed length"):
        count_document_tokens(files_df, EOS_TOKEN_ID)


def test_rejects_eos_id_outside_dtype_range(spark):
    with pytest.raises(ValueError, match="does not fit"):
        count_document_tokens(
            create_local_df(spark, [], "path string, length bigint"), 70_000
        )
