"""Packet decoding against a plain-Python decoder, on built captures and on the small tables.

All captures built here are made up for the test.
"""

from __future__ import annotations

import struct

import pytest

from skein.operators import packets as P

GOLDEN_HEADER = bytes.fromhex("A1B2C3D40002000400000000000000000000FFFF00000001")
ETH = bytes.fromhex("0200000000020200000000010800")
IPV4 = bytes.fromhex("4500004100010000401100000A0000010A0000FE")
UDP = bytes.fromhex("9C400714002D0000")
RADIUS = bytes.fromhex("01C80025000102030405060708090A0B0C0D0E0F")
AVPS = bytes.fromhex("0105626F6204060A000001050600000007")


def capture(frames: list[bytes], little: bool = False, link: int = 1) -> bytes:
    e = "<" if little else ">"
    head = struct.pack(e + "IHHiIII", 0xA1B2C3D4, 2, 4, 0, 0, 65535, link)
    recs = b"".join(struct.pack(e + "IIII", 1700000000 + i, 5, len(f), len(f)) + f for i, f in enumerate(frames))
    return head + recs


def frame(radius: bytes = RADIUS + AVPS, port: int = 1812, proto: int = 17, ether: bytes = b"\x08\x00",
          vlan: bytes = b"", ip_opts: bytes = b"") -> bytes:
    ihl = (20 + len(ip_opts)) // 4
    ip = bytes([0x40 | ihl]) + IPV4[1:9] + bytes([proto]) + IPV4[10:] + ip_opts
    udp = struct.pack(">HHHH", 40000, port, 8 + len(radius), 0)
    return ETH[:12] + vlan + ether + ip + udp + radius


# ------------------------------------------------------------- reference decoder

def py_records(value: bytes | None):
    if not value or len(value) < 24:
        return []
    magic = value[:4].hex().upper()
    if magic not in ("A1B2C3D4", "D4C3B2A1"):
        return []
    e = "<" if magic == "D4C3B2A1" else ">"
    link = struct.unpack(e + "I", value[20:24])[0]
    out, pos, i = [], 24, 0
    while pos + 16 <= len(value):
        sec, usec, cap, orig = struct.unpack(e + "IIII", value[pos:pos + 16])
        if pos + 16 + cap > len(value):
            break
        out.append((i, link, cap, orig, value[pos + 16:pos + 16 + cap], value[:24] + value[pos:pos + 16 + cap]))
        pos += 16 + cap
        i += 1
    return out


def py_decode(link: int, f: bytes) -> dict:
    d: dict = {"link": link}
    if link != 1:
        return d
    off, tags = 12, []
    while f[off:off + 2] in (b"\x81\x00", b"\x91\x00") and off + 4 <= len(f):
        tags.append(int.from_bytes(f[off + 2:off + 4], "big") & 0xFFF)
        off += 4
    d["vlan_ids"] = tags
    d["ether"] = int.from_bytes(f[off:off + 2], "big") if off + 2 <= len(f) else None
    if d["ether"] != 0x0800:
        return d
    ip = off + 2
    d["proto"] = f[ip + 9] if ip + 10 <= len(f) else None
    if ip + 1 > len(f):
        return d
    ihl = (f[ip] & 15) * 4
    if d["proto"] != 17:
        return d
    u = ip + ihl
    d["dst_port"] = int.from_bytes(f[u + 2:u + 4], "big") if u + 4 <= len(f) else None
    r = u + 8
    if len(f) - r < 20:
        d["radius"] = None
        return d
    rad = {"code": f[r], "id": f[r + 1], "length": int.from_bytes(f[r + 2:r + 4], "big"),
           "auth": f[r + 4:r + 20], "avps": []}
    p = r + 20
    while p + 2 <= len(f) and f[p + 1] >= 2 and p + f[p + 1] <= len(f):
        rad["avps"].append((f[p], f[p + 1], f[p + 2:p + f[p + 1]]))
        p += f[p + 1]
    rad["truncated"] = p < len(f)
    d["radius"] = rad
    return d


def avp_text(t: int, data: bytes) -> str:
    if t == 1:
        return data.decode("utf-8", "replace")
    if t == 4:
        return ".".join(str(b) for b in data)
    return " ".join(f"{b:02X}" for b in data)


def py_reason(d: dict, allow: set[str], ports=(1812, 1813), codes=(1, 4)):
    if d["link"] != 1:
        return "link"
    if d.get("ether") is None:
        return "malformed"
    if d["ether"] != 0x0800:
        return "ether"
    if d.get("proto") is None:
        return "malformed"
    if d["proto"] != 17:
        return "protocol"
    if d.get("dst_port") is None:
        return "malformed"
    if d["dst_port"] not in ports:
        return "port"
    rad = d.get("radius")
    if rad is None:
        return "malformed"
    if rad["code"] not in codes:
        return "code"
    if allow and not any(t == 4 and avp_text(t, v) in allow for t, _, v in rad["avps"]):
        return "nas"
    return None


def py_line(rad: dict) -> str | None:
    if rad["truncated"] or not rad["avps"] or any(n <= 2 for _, n, _ in rad["avps"]):
        return None
    parts = [str(rad["code"]), str(rad["id"]), str(rad["length"]), '"' + avp_text(0, rad["auth"]) + '"']
    for t, n, v in rad["avps"]:
        text = avp_text(t, v).replace('"', '""') if t == 1 else avp_text(t, v)
        parts += [str(t), str(n), '"' + text + '"']
    return ",".join(parts)


def expected(rows, allow):
    reasons, lines = {}, {}
    for msg_id, value in rows:
        for i, link, _cap, _orig, f, one in py_records(value):
            d = py_decode(link, f)
            reasons[(msg_id, i)] = (py_reason(d, allow), one)
            rad = d.get("radius")
            if d.get("proto") == 17 and d.get("ether") == 0x0800 and rad is not None:
                line = py_line(rad)
                if line is not None:
                    lines[(msg_id, i)] = line
    return reasons, lines


def _df(spark, rows):
    return spark.createDataFrame([(m, bytearray(v) if v is not None else None) for m, v in rows], "msg_id string, value binary")


def _check(spark, rows, allow):
    recs = P.pcap_records(_df(spark, rows))
    got_reason = {(r.msg_id, r.rec_no): (r.reject_reason, bytes(r.value) if r.value is not None else None)
                  for r in P.radius_filter(recs, addresses=sorted(allow)).collect()}
    got_lines = {(r.msg_id, r.rec_no): r.line for r in P.radius_to_csv(P.radius_packets(recs)).collect()}
    want_reason, want_lines = expected(rows, allow)
    want_reason = {k: (r, one if r is None else None) for k, (r, one) in want_reason.items()}
    assert got_reason == want_reason
    assert got_lines == want_lines


def test_golden_capture(spark):
    cap = GOLDEN_HEADER + bytes.fromhex("65920080000000000000004F0000004F") + ETH + IPV4 + UDP + RADIUS + AVPS
    recs = P.pcap_records(_df(spark, [("g", cap)]))
    line = P.radius_to_csv(P.radius_packets(recs)).first().line
    assert line == '1,200,37,"00 01 02 03 04 05 06 07 08 09 0A 0B 0C 0D 0E 0F",1,5,"bob",4,6,"10.0.0.1",5,6,"00 00 00 07"'
    kept = P.radius_filter(recs, addresses=["10.0.0.1"]).first()
    assert kept.reject_reason is None and bytes(kept.value) == cap
    hdr = P.packet_headers(recs).first()
    assert (hdr.src_ip, hdr.dst_ip, hdr.src_port, hdr.dst_port, hdr.ttl, hdr.ip_header_len) == (
        "10.0.0.1", "10.0.0.254", 40000, 1812, 64, 20)


def test_variants_match_reference_decoder(spark):
    two_nas = RADIUS[:2] + struct.pack(">H", 20 + 17 + 6) + RADIUS[4:] + AVPS[:7] + bytes.fromhex("04060A000009") + AVPS[7:]
    rows = [
        ("plain", capture([frame()])),
        ("little", capture([frame()], little=True)),
        ("vlan", capture([frame(vlan=bytes.fromhex("81000BF9"))])),
        ("qinq", capture([frame(vlan=bytes.fromhex("91000064810000C8"))])),
        ("ipopts", capture([frame(ip_opts=b"\x01\x01\x01\x00")])),
        ("port53", capture([frame(port=53)])),
        ("code2", capture([frame(radius=b"\x02" + RADIUS[1:] + AVPS)])),
        ("other_nas", capture([frame(radius=RADIUS + AVPS.replace(bytes.fromhex("0A000001"), bytes.fromhex("0A000063")))])),
        ("no_nas", capture([frame(radius=RADIUS + AVPS[:5] + AVPS[11:])])),
        ("two_nas", capture([frame(radius=two_nas)])),
        ("truncated", capture([frame(radius=RADIUS + AVPS + b"\x1a\x09\x00")])),
        ("len2", capture([frame(radius=RADIUS + AVPS + b"\x1a\x02")])),
        ("no_avps", capture([frame(radius=RADIUS)])),
        ("short_radius", capture([frame(radius=RADIUS[:10])])),
        ("tcp", capture([frame(proto=6)])),
        ("ipv6", capture([frame(ether=b"\x86\xdd")])),
        ("link113", capture([frame()], link=113)),
        ("three", capture([frame(), frame(port=53), frame(radius=b"\x04" + RADIUS[1:] + AVPS)])),
        ("cut_last", capture([frame(), frame()])[:-5]),
        ("tiny_frame", capture([b"\x02\x00\x00"])),
        ("zeros", bytes(8192)),
        ("empty", b""),
        ("null", None),
        ("junk", b"\xa1\xb2\xc3\xd4junkjunkjunkjunkjunkjunk\xff\xff\xff\xff"),
    ]
    _check(spark, rows, {"10.0.0.1"})
    _check(spark, rows, set())


def test_attributes_in_wire_order(spark):
    recs = P.pcap_records(_df(spark, [("a", capture([frame()]))]))
    rows = P.radius_attributes(P.radius_packets(recs)).orderBy("avp_no").collect()
    assert [(r.type, r.length, r.value) for r in rows] == [(1, 5, "bob"), (4, 6, "10.0.0.1"), (5, 6, "00 00 00 07")]


def test_large_allow_list_uses_a_join(spark, monkeypatch):
    rows = [("plain", capture([frame()])), ("other_nas", capture([frame(port=1813)]))]
    allow = spark.createDataFrame([(f"10.0.{i // 256}.{i % 256}",) for i in range(300)], "nas_ip string")
    monkeypatch.setattr(P, "MAX_LITERAL_ADDRESSES", 10)
    got = {r.msg_id: (r.reject_reason, r.nas_ip) for r in P.radius_filter(P.pcap_records(_df(spark, rows)), addresses=allow).collect()}
    assert got == {"plain": (None, "10.0.0.1"), "other_nas": (None, "10.0.0.1")}


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_tables_match_reference_decoder(spark, request, folder):
    d = request.getfixturevalue(folder)
    caps = spark.read.parquet(f"{d}/packet_captures.parquet").select("msg_id", "value")
    allow = {r.nas_ip for r in spark.read.parquet(f"{d}/nas_allowlist.parquet").collect()}
    rows = [(r.msg_id, bytes(r.value) if r.value is not None else None) for r in caps.collect()]
    recs = P.pcap_records(caps)
    got_reason = {}
    for r in P.radius_filter(recs, addresses=sorted(allow)).collect():
        got_reason.setdefault((r.msg_id, r.rec_no), []).append(r.reject_reason)
    want_reason, want_lines = expected(rows, allow)
    flat = {k: sorted(v, key=str)[0] for k, v in got_reason.items()}
    assert flat == {k: r for k, (r, _) in want_reason.items()}
    got_lines = {(r.msg_id, r.rec_no): r.line for r in P.radius_to_csv(P.radius_packets(recs)).collect()}
    assert got_lines == want_lines
