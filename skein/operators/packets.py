"""Packet capture decoding and RADIUS filtering as column expressions.

A capture value is a classic pcap file: a 24-byte file header whose magic
number (A1B2C3D4 as written, or byte-reversed for little-endian files) sets
the byte order of the header fields, then records of a 16-byte header
(seconds, microseconds, captured length, original length) followed by the
frame bytes.

A cursor cuts a capture into its packets in the task that read it, in time that
grows in proportion to the capture.  Packets are then decoded in Spark SQL
expressions; the walk over RADIUS attributes is an ``aggregate`` fold over a
bounded ``sequence``, as one packet holds few.  Nothing here is ordered across
rows; ``(msg_id, rec_no)`` identifies a packet.
"""

from __future__ import annotations

import struct
from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType

from skein.functions.cutting import cut
from skein.functions.plan import materialize
from skein.functions.binary import be_uint, dotted, fits, hex_pairs, mac, slice_hex

# The magic number of a classic pcap file, as a big-endian and as a little-endian writer leaves it.
BYTE_ORDERS = {bytes.fromhex("A1B2C3D4"): ">", bytes.fromhex("D4C3B2A1"): "<"}
FILE_HEADER = 24

ETHERTYPE_IPV4 = 0x0800
VLAN_TPIDS = ("8100", "9100")  # 802.1Q and QinQ tag protocol ids, as hex
IP_PROTO_UDP = 17
RADIUS_PORTS = (1812, 1813)  # authentication and accounting
RADIUS_CODES = (1, 4)  # Access-Request and Accounting-Request
AVP_USER_NAME = 1
AVP_NAS_IP_ADDRESS = 4

# Largest allow-list that is turned into a literal array; longer lists are joined.
MAX_LITERAL_ADDRESSES = 10_000

_RECORD = StructType([
    StructField("rec_no", IntegerType()), StructField("link_type", IntegerType()), StructField("_micros", LongType()),
    StructField("cap_len", IntegerType()), StructField("orig_len", IntegerType()), StructField("_file_header", BinaryType()),
    StructField("_record", BinaryType()),
])
_AVPS_TYPE = "array<struct<type:int,length:int,off:bigint>>"


def _packets(capture: memoryview) -> Iterator[tuple]:
    """Link type, time in microseconds, lengths, file header and record bytes of each complete record."""
    order = BYTE_ORDERS.get(bytes(capture[:4]))
    if order is None or len(capture) < FILE_HEADER:
        return
    (link_type,) = struct.unpack_from(order + "i", capture, 20)
    header, at = struct.Struct(order + "IIIi"), FILE_HEADER
    while at + header.size <= len(capture):
        seconds, micros, captured, original = header.unpack_from(capture, at)
        end = at + header.size + captured
        if end > len(capture):
            return
        yield (
            link_type if link_type >= 0 else None, seconds * 1_000_000 + micros, captured,
            original if original >= 0 else None, bytes(capture[:FILE_HEADER]), bytes(capture[at:end]),
        )
        at = end


def pcap_records(df: DataFrame, value: str = "value") -> DataFrame:
    """One row per complete pcap record of each capture, in file order.

    Adds ``rec_no`` (0-based), ``link_type``, ``ts``, ``cap_len``, ``orig_len``
    and ``frame`` to the columns of ``df`` other than ``value``.  Unknown magic,
    NULL or empty values give no rows; a record cut short by the end of the
    value ends the walk.
    """
    known = df.where(F.substring(value, 1, 4).isin(*BYTE_ORDERS))
    return cut(known, value, lambda capture: ((i, *p) for i, p in enumerate(_packets(capture))), _RECORD).select(
        *[c for c in df.columns if c != value], "rec_no", "link_type", F.timestamp_micros("_micros").alias("ts"), "cap_len", "orig_len",
        F.expr("substring(_record, 17)").alias("frame"), "_file_header", "_record",
    )


def ethernet_ip_udp(df: DataFrame) -> DataFrame:
    """Decode Ethernet, VLAN tags, IPv4 and UDP header fields of ``frame``.

    Rows keep their link type; the decoded columns are only meaningful for
    link type 1 (Ethernet).  IPv4 columns are NULL unless the EtherType after
    the tags is 0x0800, UDP columns NULL unless the IP protocol is 17, and any
    field that does not fit in the captured bytes is NULL.  Also adds the
    private offsets ``_ip_off``, ``_udp_off`` used by the RADIUS decoder.
    """
    fh = "frame"
    tpids = "|".join(VLAN_TPIDS)
    d = df.withColumn(
        "_tags",
        F.expr(
            f"regexp_extract(hex(substring({fh}, 13, octet_length({fh}))), "
            f"'^((?:(?:{tpids})[0-9A-F]{{4}})*)', 1)"
        ),
    )
    d = d.withColumn("_ntags", F.expr("cast(length(_tags) / 8 as int)"))
    d = d.withColumn("_ip_off", F.expr("14 + 4 * _ntags"))
    d = d.select(
        "*",
        F.expr(f"if({fits(fh, '0', 6)}, {mac(slice_hex(fh, '0', 6))}, null)").alias("dst_mac"),
        F.expr(f"if({fits(fh, '6', 6)}, {mac(slice_hex(fh, '6', 6))}, null)").alias("src_mac"),
        F.expr(
            f"transform(regexp_extract_all(_tags, '(?:{tpids})([0-9A-F]{{4}})', 1), "
            f"t -> cast(conv(t, 16, 10) as int) & 4095)"
        ).alias("vlan_ids"),
        F.expr(f"cast({be_uint(fh, '12 + 4 * _ntags', 2)} as int)").alias("ether_type"),
    )
    ip = f"ether_type = {ETHERTYPE_IPV4}"
    d = d.select(
        "*",
        F.expr(f"if({ip}, cast({be_uint(fh, '_ip_off + 1', 1)} as int), null)").alias("tos"),
        F.expr(f"if({ip}, cast({be_uint(fh, '_ip_off + 4', 2)} as int), null)").alias("ip_id"),
        F.expr(f"if({ip}, cast({be_uint(fh, '_ip_off + 8', 1)} as int), null)").alias("ttl"),
        F.expr(f"if({ip}, cast({be_uint(fh, '_ip_off + 9', 1)} as int), null)").alias("protocol"),
        F.expr(
            f"if({ip} and {fits(fh, '_ip_off + 12', 4)}, "
            f"{dotted(slice_hex(fh, '_ip_off + 12', 4))}, null)"
        ).alias("src_ip"),
        F.expr(
            f"if({ip} and {fits(fh, '_ip_off + 16', 4)}, "
            f"{dotted(slice_hex(fh, '_ip_off + 16', 4))}, null)"
        ).alias("dst_ip"),
        F.expr(f"if({ip}, cast(({be_uint(fh, '_ip_off', 1)} & 15) * 4 as int), null)").alias(
            "ip_header_len"
        ),
    )
    d = d.withColumn("_udp_off", F.expr("_ip_off + ip_header_len"))
    udp = f"protocol = {IP_PROTO_UDP}"
    return d.select(
        "*",
        F.expr(f"if({udp}, cast({be_uint(fh, '_udp_off', 2)} as int), null)").alias("src_port"),
        F.expr(f"if({udp}, cast({be_uint(fh, '_udp_off + 2', 2)} as int), null)").alias("dst_port"),
        F.expr(f"if({udp}, cast({be_uint(fh, '_udp_off + 4', 2)} as int), null)").alias("udp_len"),
        F.expr(f"if({udp}, cast({be_uint(fh, '_udp_off + 6', 2)} as int), null)").alias("udp_checksum"),
    )


HEADER_COLUMNS = [
    "dst_mac", "src_mac", "vlan_ids", "ether_type", "tos", "ip_id", "ttl", "protocol",
    "src_ip", "dst_ip", "ip_header_len", "src_port", "dst_port", "udp_len", "udp_checksum",
]


def packet_headers(records: DataFrame) -> DataFrame:
    """Header table of the Ethernet packets among ``pcap_records`` output."""
    d = ethernet_ip_udp(records.where(F.col("link_type") == 1))
    return d.select("msg_id", "rec_no", *HEADER_COLUMNS)


def filter_udp(records: DataFrame, ports: Iterable[int] = RADIUS_PORTS) -> DataFrame:
    """IPv4 UDP packets on Ethernet whose destination port is listed."""
    d = ethernet_ip_udp(records.where(F.col("link_type") == 1))
    return d.where(
        (F.col("ether_type") == ETHERTYPE_IPV4)
        & (F.col("protocol") == IP_PROTO_UDP)
        & F.col("dst_port").isin(list(ports))
    ).select("msg_id", "rec_no", "dst_port")


def with_radius(decoded: DataFrame, only_radius: bool = False) -> DataFrame:
    """Add RADIUS fields to rows of ``ethernet_ip_udp`` output.

    ``code``, ``packet_id`` (unsigned bytes), ``length`` (16-bit),
    ``authenticator`` (16 bytes) and ``avps`` read in wire order from byte 20
    while a whole attribute fits in the captured bytes; the walk stops before
    a truncated attribute or one whose length is below 2, and ``truncated``
    tells whether bytes were left over.  ``_rad_len`` is the number of
    captured bytes after the UDP header; ``only_radius`` keeps only packets
    with at least the 20 bytes of a RADIUS header, before decoding.
    """
    fh = "frame"
    d = decoded.withColumn("_rad_off", F.expr("_udp_off + 8")).withColumn(
        "_rad_len", F.expr(f"cast(octet_length({fh}) - _rad_off as int)")
    )
    if only_radius:
        d = d.where(F.col("_rad_len") >= 20)
    avp_len = f"{be_uint(fh, 'acc.pos + 1', 1)}"
    walk = f"""
      aggregate(
        if(_rad_len >= 22, sequence(1, cast(floor((_rad_len - 20) / 2) as int)), cast(array() as array<int>)),
        named_struct('pos', cast(_rad_off + 20 as bigint), 'done', false, 'avps', cast(array() as {_AVPS_TYPE})),
        (acc, i) -> if(acc.done, acc,
          if({fits(fh, 'acc.pos', 2)} and {avp_len} >= 2 and {fits(fh, 'acc.pos', avp_len)},
             named_struct('pos', acc.pos + {avp_len}, 'done', false,
                          'avps', array_append(acc.avps, named_struct(
                              'type', cast({be_uint(fh, 'acc.pos', 1)} as int),
                              'length', cast({avp_len} as int),
                              'off', acc.pos))),
             named_struct('pos', acc.pos, 'done', true, 'avps', acc.avps))),
        acc -> named_struct('end', acc.pos, 'avps', acc.avps))
    """
    ok = "(_rad_len >= 20)"
    d = d.withColumn("_walk", F.expr(f"if({ok}, {walk}, null)"))
    return materialize(d.select(
        "*",
        F.expr(f"if({ok}, cast({be_uint(fh, '_rad_off', 1)} as int), null)").alias("code"),
        F.expr(f"if({ok}, cast({be_uint(fh, '_rad_off + 1', 1)} as int), null)").alias("packet_id"),
        F.expr(f"if({ok}, cast({be_uint(fh, '_rad_off + 2', 2)} as int), null)").alias("length"),
        F.expr(f"if({ok}, substring(frame, cast(_rad_off + 5 as int), 16), null)").alias("authenticator"),
        F.expr(
            "transform(_walk.avps, a -> named_struct('type', a.type, 'length', a.length, "
            "'data', substring(frame, cast(a.off + 3 as int), a.length - 2)))"
        ).alias("avps"),
        F.expr("_walk.end < octet_length(frame)").alias("truncated"),
    ))


RADIUS_COLUMNS = ["code", "packet_id", "length", "authenticator", "avps", "truncated"]


def _ipv4_udp(records: DataFrame) -> DataFrame:
    d = ethernet_ip_udp(records.where(F.col("link_type") == 1))
    return d.where((F.col("ether_type") == ETHERTYPE_IPV4) & (F.col("protocol") == IP_PROTO_UDP))


def radius_packets(records: DataFrame) -> DataFrame:
    """RADIUS messages of every IPv4 UDP packet on Ethernet, on any port."""
    d = with_radius(_ipv4_udp(records), only_radius=True)
    return d.select("msg_id", "rec_no", *RADIUS_COLUMNS)


def avp_text(avp: str = "a") -> str:
    """SQL: readable attribute value; type 1 as text, type 4 dotted, others hex pairs."""
    return (
        f"case when {avp}.type = {AVP_USER_NAME} then make_valid_utf8(cast({avp}.data as string)) "
        f"when {avp}.type = {AVP_NAS_IP_ADDRESS} then {dotted(f'hex({avp}.data)')} "
        f"else {hex_pairs(f'hex({avp}.data)')} end"
    )


def radius_attributes(packets: DataFrame) -> DataFrame:
    """One row per attribute of ``radius_packets`` output, in wire order."""
    return packets.select(
        "msg_id", "rec_no", F.posexplode("avps").alias("avp_no", "a")
    ).select(
        "msg_id",
        "rec_no",
        F.col("avp_no").cast("int").alias("avp_no"),
        F.col("a.type").alias("type"),
        F.col("a.length").alias("length"),
        F.expr(avp_text("a")).alias("value"),
    )


def radius_csv_line() -> Column:
    """The ragged CSV line of a strictly valid packet: code,id,length,"auth"{,type,length,"value"}."""
    value = (
        f"case when a.type = {AVP_USER_NAME} then replace(make_valid_utf8(cast(a.data as string)), '\"', '\"\"') "
        f"when a.type = {AVP_NAS_IP_ADDRESS} then {dotted('hex(a.data)')} "
        f"else {hex_pairs('hex(a.data)')} end"
    )
    return F.expr(
        "concat_ws(',', cast(code as string), cast(packet_id as string), cast(length as string), "
        f"concat('\"', {hex_pairs('hex(authenticator)')}, '\"'), "
        f"array_join(transform(avps, a -> concat(cast(a.type as string), ',', cast(a.length as string), "
        f"',\"', {value}, '\"')), ','))"
    )


def strictly_valid() -> Column:
    """Attributes fill the RADIUS bytes exactly, there is one at least, none of length 2 or less."""
    return F.expr("not truncated and size(avps) >= 1 and forall(avps, a -> a.length > 2)")


def radius_to_csv(packets: DataFrame) -> DataFrame:
    """Export each strictly valid packet of ``radius_packets`` output as a CSV line."""
    return packets.where(strictly_valid()).select("msg_id", "rec_no", radius_csv_line().alias("line"))


def _address_list(spark, addresses) -> tuple[list[str] | None, DataFrame | None]:
    """Resolve the NAS allow-list: a literal list, or a one-column table of addresses.

    A table is turned into a literal list only after counting it under the
    bound; a longer list stays a table and is joined.
    """
    if addresses is None:
        return [], None
    if isinstance(addresses, DataFrame):
        col = addresses.columns[0]
        table = addresses.select(F.col(col).alias("_nas_ip")).where(F.col("_nas_ip").isNotNull()).distinct()
        n = table.limit(MAX_LITERAL_ADDRESSES + 1).count()
        if n <= MAX_LITERAL_ADDRESSES:
            return [r[0] for r in table.collect()], None
        return None, table
    return [str(a) for a in addresses], None


def _nas_listed_literal(addresses: Sequence[str]) -> Column:
    arr = "array(" + ", ".join("'" + a.replace("'", "''") + "'" for a in addresses) + ")"
    return F.expr(
        f"get(filter(transform(filter(avps, a -> a.type = {AVP_NAS_IP_ADDRESS}), a -> {dotted('hex(a.data)')}), "
        f"ip -> array_contains(cast({arr} as array<string>), ip)), 0)"
    )


def radius_filter(
    records: DataFrame,
    ports: Iterable[int] = RADIUS_PORTS,
    codes: Iterable[int] = RADIUS_CODES,
    addresses=None,
) -> DataFrame:
    """Classify every packet of ``pcap_records`` output as kept or rejected.

    Adds ``reject_reason`` (NULL when kept; otherwise the first failing test
    among link, ether, protocol, port, code, nas, with ``malformed`` where a
    needed field lies beyond the captured bytes), ``nas_ip`` (the first
    listed NAS address of a kept packet, if a list is given) and ``value``: a
    one-packet capture made of the original file header and the record,
    bytes unchanged, NULL for rejects.  ``addresses`` is a list of dotted
    addresses or a table whose first column holds them; an empty list
    accepts every address, and 0.0.0.0 is an ordinary address.
    """
    ports = list(ports)
    codes = list(codes)
    spark = records.sparkSession
    literal, table = _address_list(spark, addresses)

    d = with_radius(ethernet_ip_udp(records))
    if table is None:
        if literal:
            d = d.withColumn("nas_ip", _nas_listed_literal(literal))
            nas_ok = F.col("nas_ip").isNotNull()
        else:
            d = d.withColumn("nas_ip", F.lit(None).cast("string"))
            nas_ok = F.lit(True)
    else:
        # Allow-list too long for a literal: join the type-4 attributes to it
        # and keep the first listed one per packet.
        cand = (
            d.where(F.col("link_type") == 1)
            .select("msg_id", "rec_no", F.posexplode("avps").alias("_i", "a"))
            .where(F.col("a.type") == AVP_NAS_IP_ADDRESS)
            .select("msg_id", "rec_no", "_i", F.expr(dotted("hex(a.data)")).alias("_nas_ip"))
            .join(table, "_nas_ip", "left_semi")
            .groupBy("msg_id", "rec_no")
            .agg(F.min_by("_nas_ip", "_i").alias("nas_ip"))
        )
        d = d.join(cand, ["msg_id", "rec_no"], "left")
        nas_ok = F.col("nas_ip").isNotNull()

    reason = (
        F.when(F.col("link_type") != 1, "link")
        .when(F.col("ether_type").isNull(), "malformed")
        .when(F.col("ether_type") != ETHERTYPE_IPV4, "ether")
        .when(F.col("protocol").isNull(), "malformed")
        .when(F.col("protocol") != IP_PROTO_UDP, "protocol")
        .when(F.col("dst_port").isNull(), "malformed")
        .when(~F.col("dst_port").isin(ports), "port")
        .when(F.col("code").isNull(), "malformed")
        .when(~F.col("code").isin(codes), "code")
        .when(~nas_ok, "nas")
    )
    return materialize(d.withColumn("reject_reason", reason).withColumn(
        "value",
        F.when(F.col("reject_reason").isNull(), F.concat("_file_header", "_record")),
    ))


def reject_stats(filtered: DataFrame) -> DataFrame:
    """Rejected packets per reason; empty captures have no packets and are not counted."""
    return (
        filtered.where(F.col("reject_reason").isNotNull())
        .groupBy("reject_reason")
        .agg(F.count(F.lit(1)).alias("packets"))
    )


def nas_traffic(filtered: DataFrame) -> DataFrame:
    """Kept packets per first listed NAS address and RADIUS code."""
    return (
        filtered.where(F.col("reject_reason").isNull())
        .groupBy("nas_ip", "code")
        .agg(F.count(F.lit(1)).alias("packets"))
    )
