import struct
from itertools import accumulate

import numpy as np
import pytest
from pyspark.errors import PythonException

from starsift.llm.checksums import crc32c
from starsift.llm.queries import BYTE_TOKENIZER
from starsift.llm.records import (
    CorruptRecordError,
    fetch_records,
    frame_records,
    read_index,
    read_records,
    unframe_records,
    write_records,
)
from starsift.llm.tokens import TokenEncoder, get_tokenizer_path
from tests.llm.corpus import (
    documents,
    reference_token_ids,
    edge_case_rows,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, to_tuples

ROWS = [
    *edge_case_rows(),
    *[(900 - seed, generate_text(seed, 30)) for seed in range(60)],
]


def bitwise_crc32c(data: bytes) -> int:
    remainder = 0xFFFFFFFF
    for byte in data:
        remainder ^= byte
        for _ in range(8):
            remainder = remainder >> 1 ^ 0x82F63B78 * (remainder & 1)
    return remainder ^ 0xFFFFFFFF


def masked_crc(data: bytes) -> bytes:
    crc = bitwise_crc32c(data)
    return struct.pack("<I", ((crc >> 15 | crc << 17) + 0xA282EAD8) % 2**32)


@pytest.fixture(scope="module")
def encoder():
    return TokenEncoder(get_tokenizer_path(BYTE_TOKENIZER))


@pytest.fixture(scope="module")
def folder(spark, encoder, tmp_path_factory):
    path = tmp_path_factory.mktemp("records") / "ids é"
    write_records(
        with_conflicting_columns(documents(spark, ROWS)), encoder, str(path), shards=3
    )
    return path


def test_crc32c_matches_reference():
    assert crc32c([b"123456789"]).tolist() == [0xE3069283]
    messages = [
        np.random.default_rng(size).bytes(size) for size in [*range(300), 4093, 20_000]
    ]
    assert crc32c(messages).tolist() == list(map(bitwise_crc32c, messages))


def test_records_round_trip_in_doc_id_order(spark, folder):
    records = to_tuples(read_records(spark, str(folder)))
    expected = [
        (
            doc_id,
            np.array([*reference_token_ids(BYTE_TOKENIZER, text), 0], "<u4").tobytes(),
        )
        for doc_id, text in ROWS
    ]
    doc_ids, token_offsets, token_bytes = zip(*records)
    assert_same_rows(zip(doc_ids, token_bytes), expected)
    assert list(doc_ids) == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in ROWS if doc_id is not None),
    ]
    assert list(token_offsets) == [
        0,
        *accumulate(len(part) // 4 for part in token_bytes[:-1]),
    ]


def test_shard_is_readable_without_index(spark, folder):
    data = (folder / "shard-0000002.records").read_bytes()
    offset = 0
    entries = []
    while offset < len(data):
        (length,) = struct.unpack_from("<Q", data, offset)
        header = data[offset : offset + 8]
        payload = data[offset + 12 : offset + 12 + length]
        assert data[offset:].startswith(
            header + masked_crc(header) + payload + masked_crc(payload)
        )
        entries.append(
            (
                offset,
                length + 16,
                *struct.unpack_from("<q", payload),
                (length - 10) // 2,
            )
        )
        offset += length + 16
    index_df = read_index(spark, str(folder)).filter("shard = 2")
    assert_same_rows(index_df.select("offset", "size", "doc_id", "n_tokens"), entries)


def test_index_supports_shuffled_reads_and_point_lookups(spark, folder):
    ordered, shuffled = (
        to_tuples(read_records(spark, str(folder), seed)) for seed in (None, 1)
    )
    assert shuffled != ordered and sorted(shuffled, key=lambda row: row[1]) == ordered
    record_df = fetch_records(
        read_index(spark, str(folder)).filter("doc_id = 870"), str(folder)
    )
    assert to_tuples(record_df) == [row for row in ordered if row[0] == 870]


def test_detects_corrupt_and_truncated_frames():
    # The corruption in this test is synthetic.
    frame = frame_records([b"payload"])
    assert unframe_records([frame]) == [b"payload"]
    for offset in range(len(frame)):
        flipped = frame[:offset] + bytes([frame[offset] ^ 4]) + frame[offset + 1 :]
        for corrupt_frame in (flipped, frame[:offset]):
            with pytest.raises(CorruptRecordError):
                unframe_records([corrupt_frame])


def test_32_bit_token_ids_round_trip_and_truncated_shard_raises(spark, tmp_path):
    path = tmp_path / "wide"
    uint32_encoder = TokenEncoder(get_tokenizer_path(BYTE_TOKENIZER), end_id=70_000)
    write_records(documents(spark, [(1, "")]), uint32_encoder, str(path), shards=1)
    assert to_tuples(read_records(spark, str(path))) == [
        (1, 0, struct.pack("<I", 70_000))
    ]
    [shard] = path.glob("*.records")
    shard.write_bytes(shard.read_bytes()[:-1])
    with pytest.raises(PythonException, match="not as long as its frame says"):
        read_records(spark, str(path)).collect()


def test_empty_input_round_trips_and_existing_path_raises(spark, encoder, tmp_path):
    path = str(tmp_path / "none")
    write_records(documents(spark, []), encoder, path)
    assert to_tuples(read_records(spark, path)) == []
    with pytest.raises(FileExistsError):
        write_records(documents(spark, []), encoder, path)
