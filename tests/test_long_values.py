"""One very long capture and one very long log segment, cut in time that grows with their length (both made up)."""

from __future__ import annotations

import struct
import time

from skein.operators import cdc as C
from skein.operators import packets as P

PACKETS = 100_000


def test_capture_of_many_packets(spark):
    header = struct.pack("<IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, 1)
    packets = b"".join(struct.pack("<IIII", i, 7, 4, 60) + struct.pack(">I", i) for i in range(PACKETS))
    rows = [("m", header + packets + b"cut short"), ("n", None), ("o", b"\x00" * 99), ("p", header[:10])]
    start = time.monotonic()
    found = P.pcap_records(spark.createDataFrame(rows, "msg_id string, value binary")).where("msg_id = 'm'").selectExpr(
        "count(*)", "max(rec_no)", "count_if(conv(hex(frame), 16, 10) = rec_no)", "max(unix_micros(ts))", "max(orig_len)", "max(link_type)"
    ).first()
    assert tuple(found) == (PACKETS, PACKETS - 1, PACKETS, (PACKETS - 1) * 1_000_000 + 7, 60, 1)
    assert time.monotonic() - start < 60  # a walk that copies what it has found takes hours


def test_segment_of_many_records(spark):
    def record(i: int) -> bytes:
        payload = b"x" * (i % 5)
        return struct.pack(">IIiiqiiii", 40, len(payload), 1, 40, i, 9, 101, 0, len(payload)) + payload

    unknown, schema = struct.pack(">IIii", 16, 0, 1, 77), struct.pack(">IIiiii12x", 36, 4, 1, 200, 101, 0) + b"a in"
    segment = schema + unknown + b"".join(record(i) for i in range(3, PACKETS)) + record(0)[:-3]
    rows = spark.createDataFrame([("s", 1, segment)], "source string, first_seq long, value binary")
    found = C.cdc_records(rows).selectExpr(
        "count(*)", "sum(seq)", "sum(var_lengths[0])", "sum(length(payload))", "count_if(rec_type = 200 and seq = 1)"
    ).first()
    lengths = sum(i % 5 for i in range(3, PACKETS))
    assert tuple(found) == (PACKETS - 2, sum(range(3, PACKETS)) + 1, lengths, lengths + 4, 1)
