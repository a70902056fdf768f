"""HL7 v2 operators on small hand-built messages (all names and ids are made up)."""

from __future__ import annotations

import random

from skein.operators import hl7 as H
from skein.operators import mllp as M

CR = "\r"
EXAMPLE_TYPES = "MSH EVN PID PV1 PR1 ROL GT1 IN1 PV1 ORC OBR OBX PID PV1 OBR OBX".split()


def _messages(spark, bodies):
    return spark.createDataFrame(
        [(f"m{i}", "src", b) for i, b in enumerate(bodies)], "msg_id string, source string, body string"
    )


def _example(spark):
    segs = ["MSH|^~\\&|A|B|C|D|20260301||ADT^A01|1|P|2.4"] + [f"{t}|{i}" for i, t in enumerate(EXAMPLE_TYPES) if i]
    return _messages(spark, [CR.join(segs) + CR])


def _group_seg_nos(df):
    rows = sorted(df.collect(), key=lambda r: r.group_no)
    return [[s.seg_no for s in r.segments] for r in rows]


def test_patient_and_child_groups(spark):
    df = _example(spark)
    assert _group_seg_nos(H.hl7_patients(df)) == [list(range(2, 12)), list(range(12, 16))]
    assert _group_seg_nos(H.hl7_visits(df)) == [[2, 3, 4, 5, 6, 7], [2, 8, 9, 10, 11], [12, 13, 14, 15]]
    assert _group_seg_nos(H.hl7_procedures(df)) == [[2, 3, 4, 5]]
    assert _group_seg_nos(H.hl7_guarantors(df)) == [[2, 3, 6]]
    assert _group_seg_nos(H.hl7_insurances(df)) == [[2, 3, 7]]
    assert _group_seg_nos(H.hl7_orders(df)) == [[2, 8, 9, 10, 11], [12, 13, 14, 15]]


def test_trim_groups(spark):
    groups = H.hl7_patients(_example(spark))
    trimmed = H.hl7_trim_groups(groups, drop=["ROL"], cut_at=["IN1", "OBR"])
    assert _group_seg_nos(trimmed) == [[2, 3, 4, 6], [12, 13]]
    emptied = H.hl7_trim_groups(groups, cut_at=["PID"])
    assert _group_seg_nos(emptied) == [[], []]


def test_messages_without_patient_use_body_as_parent(spark):
    body = CR.join(["MSH|^~\\&|A|B|C|D|1||ORM^O01|9|P|2.4", "ORC|NW|1", "OBR|1", "ORC|NW|2"])
    df = _messages(spark, [body, "not hl7 at all", None])
    assert _group_seg_nos(H.hl7_orders(df)) == [[1, 2], [3]]
    assert H.hl7_patients(df).count() == 0


def test_values_decode_escapes_once(spark):
    body = "MSH|^~\\&|A\rNTE|1|\\E\\F\\E\\|x\\|y|a^b&c~d|\\H\\ok"
    rows = H.hl7_values(_messages(spark, [body])).where("seg_type = 'NTE'").collect()
    got = {(r.field_no, r.rep_no, r.comp_no, r.sub_no): r.value for r in rows}
    assert got[(2, 1, 1, 1)] == "\\F\\"
    assert got[(3, 1, 1, 1)] == "x|y"
    assert got[(4, 1, 1, 1)] == "a"
    assert got[(4, 1, 2, 1)] == "b"
    assert got[(4, 1, 2, 2)] == "c"
    assert got[(4, 2, 1, 1)] == "d"
    assert got[(5, 1, 1, 1)] == "\\H\\ok"
    msh = H.hl7_values(_messages(spark, [body])).where("seg_type = 'MSH'").collect()
    lit = {r.field_no: r.value for r in msh}
    assert lit[1] == "|" and lit[2] == "^~\\&"


def test_other_delimiters(spark):
    body = "MSH#@~\\$#APP#FAC\rPID#1##100@@@A$1##Doe@Sam"
    df = _messages(spark, [body])
    row = H.hl7_select(df, {"id": "PID|3^4&2", "given": "PID|5^2", "app": "MSH|3"}).first()
    assert (row.id, row.given, row.app) == ("1", "Sam", "APP")
    seg = H.hl7_segments(df).where("seg_type = 'PID'").first()
    assert seg.delims == "#@~\\$" and seg.fields == ["1", "", "100@@@A$1", "", "Doe@Sam"]


def test_select_locators(spark):
    body = "MSH|^~\\&|A|B|C|D|1||ADT^A01|7|P|2.4\rPID|1|X9|100^^^A&1~200^^^B||Doe\\T\\Roe^Sam"
    row = H.hl7_select(
        _messages(spark, [body]),
        {"second": "PID|3~2^1", "family": "PID|5^1", "whole": "PID|2", "missing": "PV1|3", "type": "MSH|9^1"},
    ).first()
    assert row.second == "200" and row.family == "Doe&Roe" and row.whole == "X9"
    assert row.missing is None and row.type == "ADT"


def test_headers_and_structure(spark):
    body = "MSH|^~\\&|APP|FAC|RAPP|RFAC|20260301||ADT^A08|C1|P|2.5.1|x12||AL\rEVN|A08\r\rPID|1\r"
    df = _messages(spark, [body])
    h = H.hl7_headers(df).first()
    assert (h.sending_app, h.receiving_facility, h.msg_type, h.type, h.trigger) == ("APP", "RFAC", "ADT^A08", "ADT", "A08")
    assert h.version == "2.5.1" and h.sequence_no is None and h.continuation is None and h.accept_ack == "AL"
    s = H.hl7_structure(df).first()
    assert (s.n_segments, s.types) == (3, "MSH EVN PID")


def test_to_xml(spark):
    body = "MSH|^~\\&|A\rPID|1||X|a^b~c&<d>"
    xml = H.hl7_to_xml(_messages(spark, [body])).first().xml
    assert "<PID><PID.1>1</PID.1><PID.3>X</PID.3><PID.4><PID.4.1>a</PID.4.1><PID.4.2>b</PID.4.2></PID.4><PID.4>c&amp;&lt;d&gt;</PID.4></PID>" in xml
    assert xml.startswith("<HL7Message><MSH><MSH.1>|</MSH.1>") and xml.endswith("</HL7Message>")


def test_assemble_round_trip(spark, small_dir):
    msgs = spark.read.parquet(f"{small_dir}/hl7_messages.parquet").dropDuplicates(["msg_id"])
    rebuilt = {r.msg_id: r.body for r in H.hl7_assemble(H.hl7_values(msgs)).collect()}
    checked = 0
    for r in msgs.collect():
        body = r.body
        if not body or not body.startswith("MSH"):
            continue
        segs = body.split(CR)
        if segs and segs[-1] == "":
            segs = segs[:-1]
        if "" in segs or "\\" in body[8:] or any(len(s) <= 3 for s in segs):
            continue
        assert rebuilt[r.msg_id] == CR.join(segs), r.msg_id
        checked += 1
    assert checked > 10


def test_assemble_escapes_for_the_wire(spark):
    body = "MSH|^~\\&|A\rNTE|1|a\\F\\b\\E\\c"
    out = H.hl7_assemble(H.hl7_values(_messages(spark, [body]))).first().body
    assert out == body


def test_assemble_counts_a_repeated_message_once(spark):
    body = "MSH|^~\\&|A|B\rPID|1||X^Y~Z\rPV1|1|I"
    df = spark.createDataFrame([("m1", "src", body)] * 3, "msg_id string, source string, body string")
    rows = H.hl7_assemble(H.hl7_values(df)).collect()
    assert [(r.msg_id, r.body) for r in rows] == [("m1", body)]


def test_acks(spark):
    b1 = "MSH|^~\\&|SAPP|SFAC|RAPP|RFAC|20260301||ADT^A04|CTRL1|P|2.4"
    b2 = "MSH|^~\\&|X|Y|Z|W|20260302||ORU|CTRL2|T|2.3"
    df = spark.createDataFrame(
        [("a", "s1", "2026-03-01 00:00:00", b1), ("b", "s1", "2026-03-02 00:00:00", b2),
         ("c", "s2", "2026-03-01 00:00:00", b2), ("d", "s1", "2026-03-03 00:00:00", "junk")],
        "msg_id string, source string, received_at string, body string",
    ).selectExpr("msg_id", "source", "cast(received_at as timestamp) as received_at", "body")
    acks = {(r.source, r.ack_no): (r.msg_id, r.ack) for r in H.hl7_acks(df).collect()}
    assert set(acks) == {("s1", 1), ("s1", 2), ("s2", 1)}
    assert acks[("s1", 1)] == ("a", "MSH|^~\\&|RAPP|SFAC|SAPP|RFAC|20260301||ACK^A04|HL7ACK00001|P|2.4\rMSA|AA|CTRL1||0\r")
    assert acks[("s1", 2)][1].startswith("MSH|^~\\&|Z|Y|X|W|20260302||ACK^|HL7ACK00002|T|2.3\r")


def test_route_handlers(spark):
    b = "MSH|^~\\&|A|B|C|D|1||ADT^A01|7|P|2.5.1\rPID|1"
    df = _messages(spark, [b, "MSH|^~\\&|A|B|C|D|1||ADT|7|P|2.4", "hello", ""])
    rows = {r.msg_id: r for r in H.hl7_route(df, ["HL7_ADT_A01_v251_parser"]).collect()}
    assert set(rows) == {"m0", "m1", "m2"}
    assert rows["m0"].topic == "ADT" and rows["m0"].handler == "HL7_ADT_A01_v251_parser"
    assert rows["m1"].trigger is None and rows["m1"].handler is None and rows["m1"].topic == "ERR"
    assert rows["m2"].msg_type is None and rows["m2"].topic == "ERR" and rows["m2"].body == "hello"


def _frames_of(stream: bytes) -> list[bytes]:
    out, cur = [], None
    for b in stream:
        if b == 0x0B:
            cur = bytearray()
        elif b == 0x1C:
            if cur is not None:
                out.append(bytes(cur))
            cur = None
        elif cur is not None:
            cur.append(b)
    return out


def test_mllp_messages_per_chunk(spark):
    value = b"junk\x0bm1\x1c\r\x0bm2\x1c\r\x0bpartial"
    df = spark.createDataFrame([("c", 0, bytearray(value))], "conn string, seq bigint, value binary")
    assert [r.body for r in H.mllp_messages(df).orderBy("frame_no").collect()] == ["m1", "m2"]


def test_mllp_reassemble_does_not_depend_on_chunking(spark):
    rng = random.Random(7)
    rows, expected = [], {}
    for conn in ("h1:1", "h2:2"):
        parts = [b"noise"]
        for i in range(12):
            parts.append(b"\x0b" + f"MSH|^~\\&|{conn}|{i}|é".encode() + b"\xff" * (i % 2) + b"\x1c\r")
            if i == 5:
                parts.append(b"\x0babandoned")
        parts.append(b"\x0bunfinished")
        stream = b"".join(parts)
        expected[conn] = _frames_of(stream)
        pos, seq = 0, 0
        while pos < len(stream):
            n = rng.randint(1, 40)
            rows.append((conn, seq, bytearray(stream[pos:pos + n])))
            if seq % 5 == 0:
                rows.append((conn, seq, bytearray(stream[pos:pos + n])))  # repeated chunk
            pos += n
            seq += 1
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "conn string, seq bigint, value binary")
    got = M.mllp_reassemble(df).collect()
    for conn, frames in expected.items():
        mine = sorted((r.frame_no, r.body, r.n_bytes) for r in got if r.conn == conn)
        assert [m[0] for m in mine] == list(range(len(frames)))
        assert [m[1] for m in mine] == [f.decode("utf-8", "replace") for f in frames]
        assert [m[2] for m in mine] == [len(f) for f in frames]
