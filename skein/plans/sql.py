"""Reference SQL for jobs whose result plain SQL can state.

Each statement is written for DuckDB over the same Parquet tables,
registered as views under their table names.  They restate what a job
returns from the original columns, independently of the Spark code, and
the tests compare the two.
"""

from __future__ import annotations

from skein.operators import formats as FM
from skein.operators import hl7 as H
from skein.operators import metrics as MT
from skein.plans import feeds as P
from skein.plans import hl7 as HP

# Positional transaction context of every control and change record.
_CDC_CONTEXT = """
WITH rel AS (
  SELECT * FROM cdc_log WHERE rec_type IN (1, 2, 3, 40, 41, 42, 43, 119)
), ctx AS (
  SELECT *,
    last_value(CASE WHEN rec_type IN (1, 2, 3) THEN rec_type END IGNORE NULLS) OVER (
      PARTITION BY source, txn_id ORDER BY seq
      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_ctl,
    first_value(CASE WHEN rec_type IN (2, 3) THEN seq END IGNORE NULLS) OVER (
      PARTITION BY source, txn_id ORDER BY seq
      ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS term_seq
  FROM rel
)
"""

_OP = (
    "CASE c.rec_type WHEN 40 THEN 'INSERT' WHEN 41 THEN 'DELETE' "
    "WHEN 43 THEN 'UPDAFT' WHEN 119 THEN 'TRUNCATE' END"
)

CDC_CHANGES_SQL = f"""
SELECT source, seq, txn_id, table_id,
  CASE rec_type WHEN 40 THEN 'INSERT' WHEN 41 THEN 'DELETE'
    WHEN 43 THEN 'UPDAFT' WHEN 119 THEN 'TRUNCATE' END AS op, row
FROM cdc_log WHERE rec_type IN (40, 41, 43, 119)
"""

CDC_COMMITTED_SQL = (
    _CDC_CONTEXT
    + f"""
SELECT c.source, c.seq, c.term_seq AS commit_seq, t.epoch_s AS commit_epoch_s,
  c.txn_id, c.table_id, {_OP} AS op, c.row
FROM ctx c JOIN rel t ON t.source = c.source AND t.seq = c.term_seq AND t.rec_type = 2
WHERE c.rec_type IN (40, 41, 43, 119) AND c.prev_ctl = 1
"""
)

CDC_UNCOMMITTED_SQL = (
    _CDC_CONTEXT
    + f"""
SELECT c.source, c.seq, c.txn_id, c.table_id, {_OP} AS op,
  CASE WHEN c.term_seq IS NULL THEN 'open' ELSE 'rolled_back' END AS state,
  c.term_seq AS end_seq
FROM ctx c LEFT JOIN rel t ON t.source = c.source AND t.seq = c.term_seq
WHERE c.rec_type IN (40, 41, 43, 119) AND c.prev_ctl = 1
  AND (c.term_seq IS NULL OR t.rec_type = 3)
"""
)

CDC_VIOLATIONS_SQL = (
    _CDC_CONTEXT
    + """
SELECT source, seq, rec_type, txn_id, 'duplicate_begin' AS kind
FROM ctx WHERE rec_type = 1 AND prev_ctl = 1
UNION ALL
SELECT source, seq, rec_type, txn_id, 'no_transaction' AS kind
FROM ctx WHERE rec_type IN (2, 3, 40, 41, 42, 43, 119) AND prev_ctl IS DISTINCT FROM 1
UNION ALL
SELECT source, seq, rec_type, txn_id, 'unknown_table' AS kind
FROM cdc_log WHERE rec_type IN (40, 41, 42, 43, 119)
  AND (table_id IS NULL OR table_id NOT IN (SELECT table_id FROM capture_tables WHERE table_id IS NOT NULL))
"""
)

CDC_TRANSACTIONS_SQL = (
    _CDC_CONTEXT
    + """
, opened AS (
  SELECT * FROM ctx WHERE rec_type = 1 AND prev_ctl IS DISTINCT FROM 1
), assigned AS (
  SELECT c.source, c.txn_id,
    (SELECT max(o.seq) FROM opened o
      WHERE o.source = c.source AND o.txn_id IS NOT DISTINCT FROM c.txn_id AND o.seq < c.seq) AS begin_seq
  FROM ctx c WHERE c.rec_type IN (40, 41, 42, 43, 119) AND c.prev_ctl = 1
)
SELECT o.source, o.txn_id, o.seq AS begin_seq, o.user_id, o.epoch_s AS start_epoch_s,
  o.term_seq AS end_seq,
  CASE WHEN t.rec_type = 2 THEN t.epoch_s END AS end_epoch_s,
  CASE WHEN t.rec_type = 2 THEN 'committed' WHEN t.rec_type = 3 THEN 'rolled_back' ELSE 'open' END AS outcome,
  (SELECT count(*) FROM assigned a
    WHERE a.source = o.source AND a.txn_id IS NOT DISTINCT FROM o.txn_id AND a.begin_seq = o.seq) AS changes
FROM opened o LEFT JOIN rel t ON t.source = o.source AND t.seq = o.term_seq
"""
)

CDC_LABEL_CODES_SQL = """
SELECT l.source, l.seq, l.rec_type, d.name AS rec_name, d.description AS rec_description
FROM cdc_log l
LEFT JOIN (SELECT DISTINCT code, name, description FROM cdc_code_names WHERE kind = 'rec_type') d
  ON d.code = l.rec_type
"""

CDC_CAPTURE_SQL = """
SELECT source, seq, rec_type, txn_id, table_id, CAST(NULL AS VARCHAR) AS table_name, row
FROM cdc_log WHERE rec_type IN (1, 2, 3)
UNION ALL
SELECT l.source, l.seq, l.rec_type, l.txn_id, l.table_id, t.table_name,
  CASE WHEN t.columns IS NULL OR l.row IS NULL THEN l.row
       ELSE map_from_entries(list_filter(map_entries(l.row), lambda e: list_contains(t.columns, e.key))) END AS row
FROM cdc_log l JOIN capture_tables t ON t.table_id = l.table_id
WHERE l.rec_type IN (40, 41, 42, 43, 119)
"""

BUS_THROUGHPUT_REPORT_SQL = """
SELECT source,
  count(*) FILTER (WHERE kind = 'data') AS messages,
  coalesce(sum(n_bytes) FILTER (WHERE kind = 'data'), 0) AS bytes,
  count(*) FILTER (WHERE kind = 'retransmit') AS retransmits,
  count(*) FILTER (WHERE kind = 'recovered') AS recovered,
  count(*) FILTER (WHERE kind = 'unrecoverable') AS lost,
  min(ts) AS first_ts, max(ts) AS last_ts,
  (epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6 AS seconds,
  CASE WHEN (epoch_us(max(ts)) - epoch_us(min(ts))) > 0
       THEN count(*) FILTER (WHERE kind = 'data') / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6) ELSE 0 END AS msg_rate,
  CASE WHEN (epoch_us(max(ts)) - epoch_us(min(ts))) > 0
       THEN 8 * coalesce(sum(n_bytes) FILTER (WHERE kind = 'data'), 0) / ((epoch_us(max(ts)) - epoch_us(min(ts))) / 1e6)
       ELSE 0 END AS bit_rate
FROM bus_events GROUP BY source
"""

THROUGHPUT_WINDOWS_SQL = """
SELECT to_timestamp(floor(epoch_us(ts) / 1000000)) AS window_start,
  to_timestamp(floor(epoch_us(ts) / 1000000) + 1) AS window_end, source,
  count(*) FILTER (WHERE kind = 'data') AS messages,
  coalesce(sum(n_bytes) FILTER (WHERE kind = 'data'), 0) AS bytes,
  count(*) FILTER (WHERE kind = 'data') / 1.0 AS msg_rate,
  8 * coalesce(sum(n_bytes) FILTER (WHERE kind = 'data'), 0) / 1.0 AS bit_rate,
  count(*) FILTER (WHERE kind = 'retransmit') AS retransmits,
  count(*) FILTER (WHERE kind = 'recovered') AS recovered,
  count(*) FILTER (WHERE kind = 'unrecoverable') AS lost
FROM bus_events WHERE ts IS NOT NULL
GROUP BY 1, 2, source
"""

LOSS_DELTAS_SQL = """
WITH totals AS (
  SELECT receiver, ts, coalesce(sum(lost), 0) AS total FROM transport_samples GROUP BY receiver, ts
)
SELECT receiver, ts, total,
  greatest(total - coalesce(lag(total) OVER (PARTITION BY receiver ORDER BY ts), 0), 0) AS delta
FROM totals
"""

FETCH_STATS_SQL = """
SELECT url, count(*) AS attempts, count(status) AS connected,
  count(*) FILTER (WHERE status IS NULL) AS failed,
  count(*) FILTER (WHERE status = 200) AS ok,
  count(*) FILTER (WHERE status <> 200 AND (lower(body) LIKE '%tokenexpired%'
    OR lower(body) LIKE '%badtoken%' OR lower(body) LIKE '%notoken%')) AS token_errors
FROM http_fetches GROUP BY url
"""

DROP_EMPTY_SQL = """
SELECT * FROM feed_messages WHERE value IS NOT NULL AND octet_length(value) > 0
"""

FEED_ROUTED_DELIVERY_SQL = """
SELECT msg_id, channel, "partition", "offset",
  CASE WHEN props['DESTINATION'] IN ('orders', 'billing', 'shipping', 'inventory', 'audit', 'errors',
    'adt', 'orm', 'oru') THEN props['DESTINATION'] ELSE 'unrouted' END AS topic, value
FROM feed_messages WHERE value IS NOT NULL AND octet_length(value) > 0
"""

HL7_STRUCTURE_SQL = """
SELECT msg_id, len(list_filter(string_split(body, chr(13)), lambda s: s <> '')) AS n_segments,
  array_to_string(list_transform(list_filter(string_split(body, chr(13)), lambda s: s <> ''),
    lambda s: substr(s, 1, 3)), ' ') AS types
FROM hl7_messages WHERE body IS NOT NULL
"""

# Header fields of the first segment, split plainly on the message's own field separator.
HL7_HEADERS_SQL = r"""
WITH m AS (
  SELECT msg_id, body, substr(body, 4, 5) AS d
  FROM hl7_messages
  WHERE body IS NOT NULL AND starts_with(body, 'MSH') AND length(body) >= 8
), f AS (
  SELECT msg_id, d,
         string_split(list_filter(string_split(body, chr(13)), lambda x: x <> '')[1], substr(d, 1, 1)) AS p
  FROM m
)
SELECT msg_id,
       nullif(p[3], '') AS sending_app, nullif(p[4], '') AS sending_facility,
       nullif(p[5], '') AS receiving_app, nullif(p[6], '') AS receiving_facility,
       nullif(p[7], '') AS msg_time, nullif(p[9], '') AS msg_type, nullif(p[10], '') AS control_id,
       nullif(p[11], '') AS processing_id, nullif(p[12], '') AS version,
       CASE WHEN regexp_full_match(trim(p[13]), '[+-]?[0-9]+') THEN TRY_CAST(trim(p[13]) AS BIGINT) END AS sequence_no,
       nullif(p[14], '') AS continuation, nullif(p[15], '') AS accept_ack, nullif(p[16], '') AS app_ack,
       nullif(p[17], '') AS country, nullif(p[18], '') AS charset, nullif(p[19], '') AS language,
       nullif(string_split(p[9], substr(d, 2, 1))[1], '') AS type,
       nullif(string_split(p[9], substr(d, 2, 1))[2], '') AS trigger
FROM f
"""

# Non-empty LF-separated lines of successful responses, CR before LF removed, numbered per response.
HTTP_FETCH_LINES_SQL = r"""
WITH ok AS (
  SELECT row_number() OVER () AS rid, url, fetched_at, attempt, string_split(body, chr(10)) AS parts
  FROM http_fetches
  WHERE status = 200 AND body IS NOT NULL
), p AS (
  SELECT rid, url, fetched_at, attempt, i,
         CASE WHEN i < len(parts) AND ends_with(parts[i], chr(13)) THEN left(parts[i], length(parts[i]) - 1)
              ELSE parts[i] END AS piece
  FROM (SELECT *, unnest(range(1, len(parts) + 1)) AS i FROM ok)
)
SELECT url, fetched_at, attempt,
       CAST(row_number() OVER (PARTITION BY rid ORDER BY i) - 1 AS INTEGER) AS line_no,
       piece || chr(10) AS line
FROM p
WHERE piece <> ''
"""

# Schema records cut on commas outside "(n,m)", with type names matched longest prefix first.
CDC_SCHEMAS_SQL = r"""
WITH s AS (
  SELECT source, table_id, string_split(regexp_replace(decode(payload), ',(\s*\d+\s*\))', chr(1) || '\1', 'g'), ',') AS pieces
  FROM cdc_log
  WHERE rec_type = 200
), p AS (
  SELECT source, table_id, i - 1 AS position, trim(replace(pieces[i], chr(1), ',')) AS piece
  FROM (SELECT *, unnest(range(1, len(pieces) + 1)) AS i FROM s)
), t AS (
  SELECT source, table_id, position, regexp_extract(piece, '^(\S+)', 1) AS name,
         trim(regexp_extract(piece, '^\S+\s*(.*)$', 1)) AS type_text
  FROM p
), n AS (
  SELECT *,
    CASE
      WHEN starts_with(upper(type_text), 'SMALLFLOAT') THEN 'SMALLFLOAT'
      WHEN starts_with(upper(type_text), 'SMALLINT') THEN 'SMALLINT'
      WHEN starts_with(upper(type_text), 'DATETIME') THEN 'DATETIME'
      WHEN starts_with(upper(type_text), 'INTERVAL') THEN 'INTERVAL'
      WHEN starts_with(upper(type_text), 'INTEGER') THEN 'INTEGER'
      WHEN starts_with(upper(type_text), 'NUMERIC') THEN 'NUMERIC'
      WHEN starts_with(upper(type_text), 'DECIMAL') THEN 'DECIMAL'
      WHEN starts_with(upper(type_text), 'VARCHAR') THEN 'VARCHAR'
      WHEN starts_with(upper(type_text), 'SERIAL') THEN 'SERIAL'
      WHEN starts_with(upper(type_text), 'BIGINT') THEN 'BIGINT'
      WHEN starts_with(upper(type_text), 'DOUBLE') THEN 'DOUBLE'
      WHEN starts_with(upper(type_text), 'FLOAT') THEN 'FLOAT'
      WHEN starts_with(upper(type_text), 'MONEY') THEN 'MONEY'
      WHEN starts_with(upper(type_text), 'INT8') THEN 'INT8'
      WHEN starts_with(upper(type_text), 'REAL') THEN 'REAL'
      WHEN starts_with(upper(type_text), 'CHAR') THEN 'CHAR'
      WHEN starts_with(upper(type_text), 'DATE') THEN 'DATE'
      WHEN starts_with(upper(type_text), 'BYTE') THEN 'BYTE'
      WHEN starts_with(upper(type_text), 'TEXT') THEN 'TEXT'
      ELSE 'UNKNOWN' END AS type_name
  FROM t
)
SELECT source, table_id, CAST(position AS INTEGER) AS position, name, type_name,
  CAST(CASE type_name
    WHEN 'SMALLINT' THEN 2 WHEN 'INTEGER' THEN 4 WHEN 'SERIAL' THEN 4 WHEN 'BIGINT' THEN 10 WHEN 'INT8' THEN 10
    WHEN 'SMALLFLOAT' THEN 2 WHEN 'REAL' THEN 4 WHEN 'FLOAT' THEN 4 WHEN 'DOUBLE' THEN 8
    WHEN 'NUMERIC' THEN 4 WHEN 'DATE' THEN 4
    WHEN 'CHAR' THEN coalesce(TRY_CAST(nullif(regexp_extract(type_text, '\(\s*(\d+)\s*\)', 1), '') AS INTEGER), 1)
    END AS INTEGER) AS width,
  type_name <> 'VARCHAR' AS fixed
FROM n
"""

# Segments of each message with fields split plainly after the type; MSH keeps its encoding characters first.
HL7_SEGMENTS_SQL = r"""
WITH m AS (
  SELECT msg_id, substr(body, 4, 5) AS d, list_filter(string_split(body, chr(13)), lambda x: x <> '') AS segs
  FROM hl7_messages
  WHERE body IS NOT NULL AND starts_with(body, 'MSH') AND length(body) >= 8
)
SELECT msg_id, CAST(i - 1 AS INTEGER) AS seg_no, substr(segs[i], 1, 3) AS seg_type,
       string_split(substr(segs[i], 5), substr(d, 1, 1)) AS fields, d AS delims
FROM (SELECT *, unnest(range(1, len(segs) + 1)) AS i FROM m)
"""

# Feed values decoded as UTF-8 with each maximal invalid subsequence replaced by U+FFFD.  Valid
# values decode directly; the others are cut into well-formed sequences, maximal prefixes of a
# well-formed sequence and single bytes (on the hex text), and everything but the first kind
# becomes EF BF BD.  The byte ranges are those of the Unicode table of well-formed UTF-8.
_UTF8_TAIL = "[89AB][0-9A-F]"
_UTF8_VALID = (
    "[0-7][0-9A-F]"
    f"|(?:C[2-9A-F]|D[0-9A-F]){_UTF8_TAIL}"
    f"|E0[AB][0-9A-F]{_UTF8_TAIL}"
    f"|E[1-9A-CEF]{_UTF8_TAIL}{_UTF8_TAIL}"
    f"|ED[89][0-9A-F]{_UTF8_TAIL}"
    f"|F0(?:9[0-9A-F]|[AB][0-9A-F]){_UTF8_TAIL}{_UTF8_TAIL}"
    f"|F[1-3]{_UTF8_TAIL}{_UTF8_TAIL}{_UTF8_TAIL}"
    f"|F48[0-9A-F]{_UTF8_TAIL}{_UTF8_TAIL}"
)
_UTF8_PARTIAL = (
    f"E0[AB][0-9A-F]|E[1-9A-CEF]{_UTF8_TAIL}|ED[89][0-9A-F]"
    f"|F0(?:9[0-9A-F]|[AB][0-9A-F])(?:{_UTF8_TAIL})?"
    f"|F[1-3]{_UTF8_TAIL}(?:{_UTF8_TAIL})?"
    f"|F48[0-9A-F](?:{_UTF8_TAIL})?"
)
def _utf8(blob: str) -> str:
    """SQL text of ``blob`` decoded as UTF-8 with the replacement rule above."""
    return (
        f"coalesce(try(decode({blob})), decode(unhex(array_to_string("
        f"list_transform(regexp_extract_all(hex({blob}), '{_UTF8_VALID}|{_UTF8_PARTIAL}|[0-9A-F]{{2}}'), "
        f"lambda t: CASE WHEN regexp_full_match(t, '{_UTF8_VALID}') THEN t ELSE 'EFBFBD' END), ''))))"
    )


_FEED_BODY = _utf8("value")
_FEED_BODIES = f"""SELECT msg_id, "offset", {_FEED_BODY} AS body FROM feed_messages WHERE value IS NOT NULL"""

# Bodies containing, starting with or ending with the registered texts.
FILTER_CONTAINS_SQL = f"SELECT * FROM ({_FEED_BODIES}) WHERE contains(body, '{P.CONTAINS_TEXT}')"
FILTER_STARTS_WITH_SQL = f"SELECT * FROM ({_FEED_BODIES}) WHERE starts_with(body, '{P.PREFIX_TEXT}')"
FILTER_ENDS_WITH_SQL = f"SELECT * FROM ({_FEED_BODIES}) WHERE ends_with(body, '{P.SUFFIX_TEXT}')"

# Bodies wholly matching the registered pattern; its final ``.`` is spelled as a class of every
# character but Java's line terminators, which is what ``.`` means there.
FILTER_REGEX_SQL = (
    f"SELECT * FROM ({_FEED_BODIES}) "
    "WHERE regexp_full_match(body, '[^<{]*\\border\\b[^\\n\\r\\x{85}\\x{2028}\\x{2029}]*')"
)

# Non-empty pieces between runs of spaces, numbered among all pieces.
SPLIT_TOKEN_SQL = f"""
SELECT msg_id, "offset", CAST(i - 1 AS INTEGER) AS part_no, parts[i] AS piece
FROM (SELECT *, string_split_regex(body, '{P.SPLIT_TOKEN}') AS parts FROM ({_FEED_BODIES}))
CROSS JOIN LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
WHERE parts[i] <> ''
"""

# Topic records with a value as text events, flagged when the bytes were valid UTF-8.
TOPIC_TEXT_DECODE_SQL = f"""
SELECT channel AS topic, "partition", "offset", ts, {_FEED_BODY} AS body,
       try(decode(value)) IS NOT NULL AS valid
FROM feed_messages WHERE value IS NOT NULL
"""

def _template(t: str) -> str:
    """SQL text of a decoration template with its host, time and line-break tokens replaced."""
    lit = "'" + t.replace("'", "''") + "'"
    for token, value in (("#HOSTNAME", f"'{P.HOST_NAME}'"), ("#HOSTIP", f"'{P.HOST_IP}'"),
                         ("#TIMESTAMP", f"'{P.STAMP_MS}'"), ("#CRLF", "chr(13) || chr(10)"), ("#LF", "chr(10)")):
        lit = f"replace({lit}, '{token}', {value})"
    return lit


# Every body between the registered prefix and suffix.
DECORATE_TEXT_SQL = f"""
SELECT msg_id, "offset", {_template(P.DECORATE_PREFIX)} || body || {_template(P.DECORATE_SUFFIX)} AS body
FROM ({_FEED_BODIES})
"""

# Bodies with a comma, cut at every comma, each non-empty cell bracketed; cells numbered among all.
ROUTE_SQL = f"""
SELECT msg_id, "offset", CAST(i - 1 AS INTEGER) AS part_no, '[' || parts[i] || ']' AS body
FROM (SELECT *, string_split(body, ',') AS parts FROM ({_FEED_BODIES}) WHERE contains(body, ','))
CROSS JOIN LATERAL (SELECT unnest(range(1, len(parts) + 1)) AS i)
WHERE parts[i] <> ''
"""

# One framed record per non-empty message: 0x0B, the UTF-8 body, 0x1C, 0x0D.
MLLP_EXPORT_SQL = r"""
SELECT msg_id, '\x0B'::BLOB || encode(body) || '\x1C\x0D'::BLOB AS framed
FROM hl7_messages WHERE body IS NOT NULL AND length(body) > 0
"""

# An AA acknowledgement per message starting with MSH, numbered per source by arrival, then id;
# header fields split plainly on the message's own separators.
HL7_ACKS_SQL = r"""
WITH m AS (
  SELECT source, msg_id, received_at, fs, cs, string_split(string_split(body, chr(13))[1], fs) AS p
  FROM (SELECT *, CASE WHEN length(body) >= 8 THEN substr(body, 4, 1) ELSE '|' END AS fs,
               CASE WHEN length(body) >= 8 THEN substr(body, 5, 1) ELSE '^' END AS cs
        FROM hl7_messages)
  WHERE starts_with(body, 'MSH')
), n AS (
  SELECT *, row_number() OVER (PARTITION BY source ORDER BY received_at NULLS FIRST, msg_id NULLS FIRST) AS ack_no
  FROM m
)
SELECT source, msg_id, ack_no,
       'MSH' || fs || coalesce(p[2], '') || fs || coalesce(p[5], '') || fs || coalesce(p[4], '') || fs
       || coalesce(p[3], '') || fs || coalesce(p[6], '') || fs || coalesce(p[7], '') || fs || fs
       || 'ACK' || cs || coalesce(string_split(p[9], cs)[2], '') || fs || printf('HL7ACK%05d', ack_no) || fs
       || coalesce(p[11], '') || fs || coalesce(p[12], '') || chr(13)
       || 'MSA' || fs || 'AA' || fs || coalesce(p[10], '') || fs || fs || '0' || chr(13) AS ack
FROM n
"""

# Words per 5-second window aligned to the epoch; a body splits on single spaces with trailing
# empty tokens dropped, so '' is one empty word and a body of spaces has none.
_BUS_WORD_COUNTS = """
WITH t AS (
  SELECT make_timestamp(epoch_us(ts) - ((epoch_us(ts) % 5000000) + 5000000) % 5000000) AS window_start,
         CASE WHEN body = '' THEN ['']
              WHEN rtrim(body, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(body, ' '), ' ') END AS words
  FROM bus_events WHERE ts IS NOT NULL AND body IS NOT NULL
)
SELECT window_start, window_start + INTERVAL 5 SECOND AS window_end, word, count(*) AS count
FROM (SELECT window_start, unnest(words) AS word FROM t)
GROUP BY window_start, word
"""
BUS_WORD_COUNT_STREAM_SQL = _BUS_WORD_COUNTS

# The 100 most frequent words of each window, ties by word.
PREVIEW_SQL = f"""
SELECT * FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word) AS INTEGER) AS rank
  FROM ({_BUS_WORD_COUNTS})
) WHERE rank <= 100
"""

# Lines trimmed of Java white space, cut on commas, cells named by position (the default names,
# then column<i>); when a surplus cell's name repeats a configured one, the later cell wins.
_CSV_NAMES = "[" + ", ".join(f"'{c}'" for c in FM.DEFAULT_COLUMNS) + "]"
_CSV_ENTRIES = rf"""
WITH c AS (
  SELECT msg_id, "offset",
         string_split(regexp_replace(body, '^[ \t\n\x0B\f\r]+|[ \t\n\x0B\f\r]+$', '', 'g'), ',') AS cells
  FROM ({_FEED_BODIES})
), n AS (
  SELECT msg_id, "offset",
         list_transform(range(len(cells)), lambda i: {{'k': coalesce({_CSV_NAMES}[i + 1], 'column' || i), 'v': cells[i + 1]}}) AS named
  FROM c
)
SELECT msg_id, "offset",
       list_filter(named, lambda e, i: NOT list_contains(list_transform(list_slice(named, i + 1, len(named)), lambda x: x.k), e.k)) AS entries
FROM n
"""
CSV_TO_FIELDS_SQL = f"""SELECT msg_id, "offset", map_from_entries(entries) AS fields FROM ({_CSV_ENTRIES})"""

# The same cells as a JSON object of strings, keys in code-point order, then LF.
CSV_TO_JSON_SQL = f"""
SELECT msg_id, "offset", CAST(to_json(map_from_entries(list_sort(entries))) AS VARCHAR) || chr(10) AS json
FROM ({_CSV_ENTRIES})
"""

# Segment groups starting at each PID or MRG, per landed message row (repeated rows stay).
_HL7_ROW_SEGMENTS = r"""
WITH m AS (
  SELECT row_number() OVER () AS rid, msg_id, substr(body, 4, 5) AS d,
         list_filter(string_split(body, chr(13)), lambda x: x <> '') AS segs
  FROM hl7_messages
  WHERE body IS NOT NULL AND starts_with(body, 'MSH') AND length(body) >= 8
)
SELECT rid, msg_id, CAST(i - 1 AS INTEGER) AS seg_no, substr(segs[i], 1, 3) AS seg_type,
       string_split(substr(segs[i], 5), substr(d, 1, 1)) AS fields
FROM (SELECT *, unnest(range(1, len(segs) + 1)) AS i FROM m)
"""
_PATIENT_START_LIST = ", ".join(f"'{t}'" for t in H.PATIENT_STARTS)
HL7_GROUPS_SQL = f"""
WITH g AS (
  SELECT *, sum(CASE WHEN seg_type IN ({_PATIENT_START_LIST}) THEN 1 ELSE 0 END)
              OVER (PARTITION BY rid ORDER BY seg_no ROWS UNBOUNDED PRECEDING) AS k
  FROM ({_HL7_ROW_SEGMENTS})
)
SELECT msg_id, CAST(k - 1 AS INTEGER) AS group_no, list(row(seg_no, seg_type, fields) ORDER BY seg_no) AS segments
FROM g WHERE k > 0
GROUP BY rid, msg_id, k
"""
HL7_PATIENTS_SQL = HL7_GROUPS_SQL

def _in_list(types) -> str:
    return "(" + ", ".join(f"'{t}'" for t in types) + ")"


# Patient groups as parents (or, for a message without patients, all its segments but MSH):
# one row per member segment, ``parent`` numbering the parents of a message row in order.
_HL7_PATIENT_PARENTS = f"""
hs AS ({_HL7_ROW_SEGMENTS}),
hp AS (
  SELECT *, sum(CASE WHEN seg_type IN {_in_list(H.PATIENT_STARTS)} THEN 1 ELSE 0 END)
              OVER (PARTITION BY rid ORDER BY seg_no ROWS UNBOUNDED PRECEDING) AS k,
            max(CASE WHEN seg_type IN {_in_list(H.PATIENT_STARTS)} THEN 1 ELSE 0 END) OVER (PARTITION BY rid) AS has_pat
  FROM hs
),
pat AS (
  SELECT rid, msg_id, CASE WHEN has_pat = 1 THEN k ELSE 1 END AS parent, seg_no, seg_type, fields
  FROM hp WHERE (has_pat = 1 AND k > 0) OR (has_pat = 0 AND seg_type <> 'MSH')
)"""


def _child_groups(name: str, src: str, start: str, prefix_drop=(), cut=()) -> str:
    """CTEs giving ``name``: members of the child groups of every parent in ``src``.

    A child group is the parent's segments before its first start (less
    ``prefix_drop``), then one start segment up to the next start, cut
    before the first segment of a ``cut`` type.  ``g`` numbers the groups of
    a message row from 1, parents first, then starts.
    """
    drop = f"AND x.seg_type NOT IN {_in_list(prefix_drop)}" if prefix_drop else ""
    cut_col = (
        f"min(CASE WHEN seg_type IN {_in_list(cut)} THEN seg_no END) OVER (PARTITION BY rid, parent, c)"
        if cut else "CAST(NULL AS INTEGER)"
    )
    return f"""
{name}_c AS (
  SELECT *, sum(CASE WHEN {start} THEN 1 ELSE 0 END)
              OVER (PARTITION BY rid, parent ORDER BY seg_no ROWS UNBOUNDED PRECEDING) AS c
  FROM {src}
),
{name}_x AS (SELECT *, {cut_col} AS cut_at FROM {name}_c),
{name}_n AS (
  SELECT rid, msg_id, parent, c, row_number() OVER (PARTITION BY rid ORDER BY parent, c) AS g
  FROM (SELECT DISTINCT rid, msg_id, parent, c FROM {name}_c WHERE c > 0)
),
{name} AS (
  SELECT n.rid, n.msg_id, n.g, x.seg_no, x.seg_type, x.fields
  FROM {name}_n n JOIN {name}_x x ON x.rid = n.rid AND x.parent = n.parent
  WHERE (x.c = 0 {drop}) OR (x.c = n.c AND (x.cut_at IS NULL OR x.seg_no < x.cut_at))
)"""


def _groups_select(name: str) -> str:
    return (
        f"SELECT msg_id, CAST(g - 1 AS INTEGER) AS group_no, "
        f"list(row(seg_no, seg_type, fields) ORDER BY seg_no) AS segments FROM {name} GROUP BY rid, msg_id, g"
    )


# Visits: within each patient parent, one group per PV1 with the patient's leading segments.
_HL7_VISITS = _HL7_PATIENT_PARENTS + "," + _child_groups("vis", "pat", "seg_type = 'PV1'")
HL7_VISITS_SQL = f"WITH {_HL7_VISITS}\n{_groups_select('vis')}"

# Parents of the order-like groups: the visits, else the patients, else the message without MSH.
_HL7_CHILD_PARENTS = _HL7_VISITS + """,
par AS (
  SELECT rid, msg_id, g AS parent, seg_no, seg_type, fields FROM vis
  UNION ALL
  SELECT rid, msg_id, parent, seg_no, seg_type, fields FROM pat WHERE rid NOT IN (SELECT rid FROM vis)
)"""

HL7_PROCEDURES_SQL = (
    f"WITH {_HL7_CHILD_PARENTS},"
    + _child_groups("proc", "par", "seg_type = 'PR1'", cut=("GT1", "IN1"))
    + f"\n{_groups_select('proc')}"
)
HL7_GUARANTORS_SQL = (
    f"WITH {_HL7_CHILD_PARENTS},"
    + _child_groups("gua", "par", "seg_type = 'GT1'", prefix_drop=("PR1", "ROL"), cut=("IN1",))
    + f"\n{_groups_select('gua')}"
)
HL7_INSURANCES_SQL = (
    f"WITH {_HL7_CHILD_PARENTS},"
    + _child_groups("ins", "par", "seg_type = 'IN1'", prefix_drop=("PR1", "ROL", "GT1"))
    + f"\n{_groups_select('ins')}"
)
# Orders start at ORC when the parent has one, else at OBR.
HL7_ORDERS_SQL = (
    f"WITH {_HL7_CHILD_PARENTS},"
    + """
opar AS (
  SELECT *, CASE WHEN max(CASE WHEN seg_type = 'ORC' THEN 1 ELSE 0 END) OVER (PARTITION BY rid, parent) = 1
                 THEN 'ORC' ELSE 'OBR' END AS start_type
  FROM par
),"""
    + _child_groups("ord", "opar", "seg_type = start_type")
    + f"\n{_groups_select('ord')}"
)

# Patient groups less the registered dropped types, each cut before its first registered cut type;
# a group left empty keeps its row.
HL7_TRIM_GROUPS_SQL = f"""
WITH g AS (
  SELECT *, sum(CASE WHEN seg_type IN {_in_list(H.PATIENT_STARTS)} THEN 1 ELSE 0 END)
              OVER (PARTITION BY rid ORDER BY seg_no ROWS UNBOUNDED PRECEDING) AS k
  FROM ({_HL7_ROW_SEGMENTS})
), t AS (
  SELECT *, seg_type NOT IN {_in_list(HP.TRIM_DROP)} AS kept,
         min(CASE WHEN seg_type IN {_in_list(HP.TRIM_CUT_AT)} THEN seg_no END) OVER (PARTITION BY rid, k) AS cut_at
  FROM g WHERE k > 0
)
SELECT msg_id, CAST(k - 1 AS INTEGER) AS group_no,
       coalesce(list(row(seg_no, seg_type, fields) ORDER BY seg_no)
                  FILTER (WHERE kept AND (cut_at IS NULL OR seg_no < cut_at)), []) AS segments
FROM t GROUP BY rid, msg_id, k
"""

def _u(hx: str, off: str, n: int, little: str | None = None) -> str:
    """Unsigned n-byte integer at byte ``off`` of hex text ``hx``, NULL past its end."""
    def pairs(order):
        return " || ".join(f"substr({hx}, 2 * ({off}) + {2 * i + 1}, 2)" for i in order)
    big = f"('0x' || {pairs(range(n))})::UBIGINT"
    value = big if little is None else f"CASE WHEN {little} THEN ('0x' || {pairs(reversed(range(n)))})::UBIGINT ELSE {big} END"
    return f"CASE WHEN length({hx}) >= 2 * (({off}) + {n}) THEN CAST({value} AS BIGINT) END"


# Complete records of every capture, walked with a recursive query from byte 24; the magic
# number chooses the byte order of the header fields.
_PCAP_RECORDS = f"""
cap AS (
  SELECT row_number() OVER () AS rid, msg_id, hex(value) AS hx, substr(hex(value), 1, 8) = 'D4C3B2A1' AS little
  FROM packet_captures
  WHERE value IS NOT NULL AND substr(hex(value), 1, 8) IN ('A1B2C3D4', 'D4C3B2A1')
),
walk AS (
  SELECT rid, 0 AS rec_no, CAST(24 AS BIGINT) AS pos FROM cap
  UNION ALL
  SELECT w.rid, w.rec_no + 1, w.pos + 16 + {_u('c.hx', 'w.pos + 8', 4, 'c.little')}
  FROM walk w JOIN cap c ON c.rid = w.rid
  WHERE length(c.hx) >= 2 * (w.pos + 16 + {_u('c.hx', 'w.pos + 8', 4, 'c.little')})
),
rec AS (
  SELECT c.rid, c.msg_id, w.rec_no, c.hx, w.pos, {_u('c.hx', '20', 4, 'c.little')} AS link_type,
         {_u('c.hx', 'w.pos', 4, 'c.little')} AS sec, {_u('c.hx', 'w.pos + 4', 4, 'c.little')} AS usec,
         {_u('c.hx', 'w.pos + 8', 4, 'c.little')} AS cap_len, {_u('c.hx', 'w.pos + 12', 4, 'c.little')} AS orig_len,
         substr(c.hx, 2 * (w.pos + 16) + 1, 2 * {_u('c.hx', 'w.pos + 8', 4, 'c.little')}) AS f
  FROM walk w JOIN cap c ON c.rid = w.rid
  WHERE length(c.hx) >= 2 * (w.pos + 16 + {_u('c.hx', 'w.pos + 8', 4, 'c.little')})
)"""

PCAP_RECORDS_SQL = f"""
WITH RECURSIVE {_PCAP_RECORDS}
SELECT msg_id, CAST(rec_no AS INTEGER) AS rec_no, CAST(link_type AS INTEGER) AS link_type,
       make_timestamp(sec * 1000000 + usec) AS ts, CAST(cap_len AS INTEGER) AS cap_len,
       CAST(orig_len AS INTEGER) AS orig_len, unhex(f) AS frame
FROM rec
"""


def _dotted(hx: str, off: str) -> str:
    return (f"CASE WHEN length({hx}) >= 2 * (({off}) + 4) THEN array_to_string(list_transform(range(4), "
            f"lambda i: CAST(('0x' || substr({hx}, 2 * ({off} + i) + 1, 2))::INTEGER AS VARCHAR)), '.') END")


def _mac(hx: str, off: int) -> str:
    return (f"CASE WHEN length({hx}) >= 2 * ({off} + 6) THEN array_to_string(list_transform(range(6), "
            f"lambda i: lower(substr({hx}, 2 * ({off} + i) + 1, 2))), ':') END")


# Ethernet packets: addresses, 802.1Q/QinQ tags, then IPv4 fields when the EtherType after the tags
# is 0x0800 and UDP fields when the protocol is 17; a field past the captured bytes is NULL.
_PACKET_HEADERS = f"""
eth AS (
  SELECT *, regexp_extract(substr(f, 25), '^((?:(?:8100|9100)[0-9A-F]{{4}})*)', 1) AS tags FROM rec WHERE link_type = 1
),
eth2 AS (SELECT *, 14 + 4 * (length(tags) // 8) AS ipo, {_u('f', '12 + 4 * (length(tags) // 8)', 2)} AS ether_type FROM eth),
ip AS (
  SELECT *, CASE WHEN ether_type = 2048 THEN {_u('f', 'ipo', 1)} END AS ip0,
         CASE WHEN ether_type = 2048 THEN {_u('f', 'ipo + 9', 1)} END AS protocol
  FROM eth2
),
hdr AS (
  SELECT msg_id, CAST(rec_no AS INTEGER) AS rec_no, {_mac('f', 0)} AS dst_mac, {_mac('f', 6)} AS src_mac,
         list_transform(range(length(tags) // 8), lambda i: CAST(('0x' || substr(tags, 8 * i + 5, 4))::INTEGER & 4095 AS INTEGER)) AS vlan_ids,
         CAST(ether_type AS INTEGER) AS ether_type,
         CAST(CASE WHEN ether_type = 2048 THEN {_u('f', 'ipo + 1', 1)} END AS INTEGER) AS tos,
         CAST(CASE WHEN ether_type = 2048 THEN {_u('f', 'ipo + 4', 2)} END AS INTEGER) AS ip_id,
         CAST(CASE WHEN ether_type = 2048 THEN {_u('f', 'ipo + 8', 1)} END AS INTEGER) AS ttl,
         CAST(protocol AS INTEGER) AS protocol,
         CASE WHEN ether_type = 2048 THEN {_dotted('f', 'ipo + 12')} END AS src_ip,
         CASE WHEN ether_type = 2048 THEN {_dotted('f', 'ipo + 16')} END AS dst_ip,
         CAST((ip0 & 15) * 4 AS INTEGER) AS ip_header_len,
         CAST(CASE WHEN protocol = 17 THEN {_u('f', 'ipo + (ip0 & 15) * 4', 2)} END AS INTEGER) AS src_port,
         CAST(CASE WHEN protocol = 17 THEN {_u('f', 'ipo + (ip0 & 15) * 4 + 2', 2)} END AS INTEGER) AS dst_port,
         CAST(CASE WHEN protocol = 17 THEN {_u('f', 'ipo + (ip0 & 15) * 4 + 4', 2)} END AS INTEGER) AS udp_len,
         CAST(CASE WHEN protocol = 17 THEN {_u('f', 'ipo + (ip0 & 15) * 4 + 6', 2)} END AS INTEGER) AS udp_checksum
  FROM ip
)"""

PACKET_HEADERS_SQL = f"WITH RECURSIVE {_PCAP_RECORDS},{_PACKET_HEADERS}\nSELECT * FROM hdr"

# IPv4 UDP packets on Ethernet to the RADIUS ports.
FILTER_UDP_SQL = (
    f"WITH RECURSIVE {_PCAP_RECORDS},{_PACKET_HEADERS}\n"
    f"SELECT msg_id, rec_no, dst_port FROM hdr WHERE ether_type = 2048 AND protocol = 17 AND dst_port IN (1812, 1813)"
)

# RADIUS messages after the UDP header of IPv4 UDP packets (any port) with at least 20 bytes;
# attributes are walked recursively from byte 20 while a whole one of length 2 or more fits.
_RADIUS = _PACKET_HEADERS + f""",
rad AS (
  SELECT rid, msg_id, rec_no, f, ipo + (ip0 & 15) * 4 + 8 AS ro, length(f) // 2 AS flen
  FROM ip WHERE ether_type = 2048 AND protocol = 17 AND length(f) // 2 - (ipo + (ip0 & 15) * 4 + 8) >= 20
),
avw AS (
  SELECT rid, rec_no, 0 AS avp_no, ro + 20 AS pos FROM rad
  UNION ALL
  SELECT a.rid, a.rec_no, a.avp_no + 1, a.pos + {_u('r.f', 'a.pos + 1', 1)}
  FROM avw a JOIN rad r ON r.rid = a.rid AND r.rec_no = a.rec_no
  WHERE r.flen >= a.pos + 2 AND {_u('r.f', 'a.pos + 1', 1)} >= 2 AND r.flen >= a.pos + {_u('r.f', 'a.pos + 1', 1)}
),
avp AS (
  SELECT a.rid, a.rec_no, a.avp_no, CAST({_u('r.f', 'a.pos', 1)} AS INTEGER) AS type,
         CAST({_u('r.f', 'a.pos + 1', 1)} AS INTEGER) AS alen,
         unhex(substr(r.f, 2 * (a.pos + 2) + 1, 2 * ({_u('r.f', 'a.pos + 1', 1)} - 2))) AS data
  FROM avw a JOIN rad r ON r.rid = a.rid AND r.rec_no = a.rec_no
  WHERE r.flen >= a.pos + 2 AND {_u('r.f', 'a.pos + 1', 1)} >= 2 AND r.flen >= a.pos + {_u('r.f', 'a.pos + 1', 1)}
),
pkt AS (
  SELECT r.rid, r.msg_id, CAST(r.rec_no AS INTEGER) AS rec_no,
         CAST({_u('r.f', 'r.ro', 1)} AS INTEGER) AS code, CAST({_u('r.f', 'r.ro + 1', 1)} AS INTEGER) AS packet_id,
         CAST({_u('r.f', 'r.ro + 2', 2)} AS INTEGER) AS length, unhex(substr(r.f, 2 * (r.ro + 4) + 1, 32)) AS authenticator,
         (SELECT max(pos) FROM avw w WHERE w.rid = r.rid AND w.rec_no = r.rec_no) < r.flen AS truncated
  FROM rad r
)"""

RADIUS_PACKETS_SQL = f"""
WITH RECURSIVE {_PCAP_RECORDS},{_RADIUS}
SELECT p.msg_id, p.rec_no, p.code, p.packet_id, p.length, p.authenticator,
       coalesce(list(row(a.type, a.alen, a.data) ORDER BY a.avp_no) FILTER (WHERE a.avp_no IS NOT NULL), []) AS avps,
       p.truncated
FROM pkt p LEFT JOIN avp a ON a.rid = p.rid AND a.rec_no = p.rec_no
GROUP BY p.rid, p.msg_id, p.rec_no, p.code, p.packet_id, p.length, p.authenticator, p.truncated
"""


def _avp_value(quote_doubled: bool = False) -> str:
    text = _utf8("a.data")
    if quote_doubled:
        text = f"replace({text}, '\"', '\"\"')"
    return (
        f"CASE WHEN a.type = 1 THEN {text} "
        "WHEN a.type = 4 THEN array_to_string(list_transform(range(octet_length(a.data)), "
        "lambda i: CAST(('0x' || substr(hex(a.data), 2 * i + 1, 2))::INTEGER AS VARCHAR)), '.') "
        "ELSE trim(regexp_replace(hex(a.data), '(..)', '\\1 ', 'g')) END"
    )


# One row per attribute: user names as text, NAS addresses dotted, the rest as hex pairs.
RADIUS_ATTRIBUTES_SQL = f"""
WITH RECURSIVE {_PCAP_RECORDS},{_RADIUS}
SELECT p.msg_id, p.rec_no, CAST(a.avp_no AS INTEGER) AS avp_no, a.type, a.alen AS length, {_avp_value()} AS value
FROM pkt p JOIN avp a ON a.rid = p.rid AND a.rec_no = p.rec_no
"""

# Packets whose attributes fill the message exactly, at least one and none of length 2 or less,
# as ragged CSV lines.
RADIUS_TO_CSV_SQL = f"""
WITH RECURSIVE {_PCAP_RECORDS},{_RADIUS}
SELECT p.msg_id, p.rec_no,
       p.code || ',' || p.packet_id || ',' || p.length || ',"' || trim(regexp_replace(hex(p.authenticator), '(..)', '\\1 ', 'g')) || '"'
       || ',' || string_agg(a.type || ',' || a.alen || ',"' || {_avp_value(True)} || '"', ',' ORDER BY a.avp_no) AS line
FROM pkt p JOIN avp a ON a.rid = p.rid AND a.rec_no = p.rec_no
WHERE NOT p.truncated
GROUP BY p.rid, p.msg_id, p.rec_no, p.code, p.packet_id, p.length, p.authenticator
HAVING min(a.alen) > 2
"""

def _dotted_blob(blob: str) -> str:
    return (f"array_to_string(list_transform(range(octet_length({blob})), "
            f"lambda i: CAST(('0x' || substr(hex({blob}), 2 * i + 1, 2))::INTEGER AS VARCHAR)), '.')")


# Every packet classified by the first failing test (link, ether, protocol, port, code, nas,
# with malformed where a needed field is beyond the captured bytes); the NAS test passes when a
# type-4 attribute is on the allow-list (an empty list passes all).  Kept packets carry their
# first listed NAS address and a one-packet capture: the file header and the record.
_RADIUS_FILTER = _RADIUS + f""",
flt AS (
  SELECT r.rid, r.msg_id, CAST(r.rec_no AS INTEGER) AS rec_no, r.link_type, i.ether_type, i.protocol,
         CASE WHEN i.protocol = 17 THEN {_u('i.f', 'i.ipo + (i.ip0 & 15) * 4 + 2', 2)} END AS dst_port, p.code,
         (SELECT min_by({_dotted_blob('a.data')}, a.avp_no) FROM avp a
           WHERE a.rid = r.rid AND a.rec_no = r.rec_no AND a.type = 4
             AND {_dotted_blob('a.data')} IN (SELECT nas_ip FROM nas_allowlist WHERE nas_ip IS NOT NULL)) AS nas_ip,
         unhex(substr(r.hx, 1, 48) || substr(r.hx, 2 * r.pos + 1, 2 * (16 + r.cap_len))) AS capture
  FROM rec r
  LEFT JOIN ip i ON i.rid = r.rid AND i.rec_no = r.rec_no
  LEFT JOIN pkt p ON p.rid = r.rid AND p.rec_no = r.rec_no
),
cls AS (
  SELECT *, CASE
      WHEN link_type <> 1 THEN 'link'
      WHEN ether_type IS NULL THEN 'malformed' WHEN ether_type <> 2048 THEN 'ether'
      WHEN protocol IS NULL THEN 'malformed' WHEN protocol <> 17 THEN 'protocol'
      WHEN dst_port IS NULL THEN 'malformed' WHEN dst_port NOT IN (1812, 1813) THEN 'port'
      WHEN code IS NULL THEN 'malformed' WHEN code NOT IN (1, 4) THEN 'code'
      WHEN nas_ip IS NULL AND (SELECT count(nas_ip) FROM nas_allowlist) > 0 THEN 'nas'
    END AS reject_reason
  FROM flt
)"""

RADIUS_FILTER_SQL = f"""
WITH RECURSIVE {_PCAP_RECORDS},{_RADIUS_FILTER}
SELECT msg_id, rec_no, reject_reason, CASE WHEN reject_reason IS NULL THEN capture END AS value FROM cls
"""

# Rejected packets per reason.
RADIUS_REJECT_STATS_SQL = f"""
WITH RECURSIVE {_PCAP_RECORDS},{_RADIUS_FILTER}
SELECT reject_reason, count(*) AS packets FROM cls WHERE reject_reason IS NOT NULL GROUP BY reject_reason
"""

# Kept packets per first listed NAS address and code.
RADIUS_NAS_TRAFFIC_SQL = f"""
WITH RECURSIVE {_PCAP_RECORDS},{_RADIUS_FILTER}
SELECT nas_ip, code, count(*) AS packets FROM cls WHERE reject_reason IS NULL GROUP BY nas_ip, code
"""

def _rx(c: str) -> str:
    """SQL text of a regular-expression atom matching exactly the character in column ``c``."""
    return f"('\\x{{' || printf('%x', unicode({c})) || '}}')"


_HL7_SEPS = f"('[' || {_rx('fs')} || {_rx('cs')} || {_rx('rs')} || {_rx('ss')} || ']')"


def _split_esc(t: str, x: str) -> str:
    """``t`` cut on separator column ``x`` except inside an escape; plain cut when there is none."""
    token = (f"('((?:' || {_rx('es')} || '[EFRST]' || {_rx('es')} || '|' || {_rx('es')} || {_HL7_SEPS} "
             f"|| '|[^' || {_rx(x)} || '])*)' || {_rx(x)})")
    return f"CASE WHEN instr({t}, es) = 0 THEN string_split({t}, {x}) ELSE regexp_extract_all({t} || {x}, {token}, 1) END"


def _unescape(t: str) -> str:
    """One left-to-right pass: \\E\\ \\F\\ \\S\\ \\R\\ \\T\\ and escape+separator decoded, others kept."""
    piece = (f"({_rx('es')} || '[EFRST]' || {_rx('es')} || '|' || {_rx('es')} || {_HL7_SEPS} "
             f"|| '|[^' || {_rx('es')} || ']+|' || {_rx('es')})")
    return (
        f"CASE WHEN instr({t}, es) = 0 THEN {t} ELSE array_to_string(list_transform(regexp_extract_all({t}, {piece}, 0), "
        "lambda p: CASE WHEN length(p) = 3 AND p[1] = es AND p[3] = es THEN "
        "CASE p[2] WHEN 'E' THEN es WHEN 'F' THEN fs WHEN 'S' THEN cs WHEN 'R' THEN rs WHEN 'T' THEN ss END "
        "WHEN length(p) = 2 AND p[1] = es THEN p[2] ELSE p END), '') END"
    )


# Messages with their own delimiters and escape-aware segment fields.
_HL7_ESCAPED_SEGMENTS = f"""
hm AS (
  SELECT row_number() OVER () AS rid, msg_id, substr(body, 4, 1) AS fs, substr(body, 5, 1) AS cs, substr(body, 6, 1) AS rs,
         substr(body, 7, 1) AS es, substr(body, 8, 1) AS ss,
         list_filter(string_split(body, chr(13)), lambda x: x <> '') AS segs
  FROM hl7_messages
  WHERE body IS NOT NULL AND starts_with(body, 'MSH') AND length(body) >= 8
),
hseg AS (
  SELECT *, CAST(i - 1 AS INTEGER) AS seg_no, substr(segs[i], 1, 3) AS seg_type,
         CASE WHEN length(segs[i]) <= 3 THEN []::VARCHAR[] ELSE {_split_esc('substr(segs[i], 5)', 'fs')} END AS fl
  FROM (SELECT *, unnest(range(1, len(segs) + 1)) AS i FROM hm)
)"""

# Leaves of every message: segments cut on CR, fields, repetitions, components and
# subcomponents split honouring escapes, values decoded; MSH-1 and MSH-2 kept literal.
_HL7_LEAVES = _HL7_ESCAPED_SEGMENTS + f""",
hfld AS (
  SELECT *, CAST(j AS INTEGER) AS field_no, nf[j] AS ftext, seg_type = 'MSH' AND j IN (1, 2) AS lit
  FROM (SELECT *, CASE WHEN seg_type = 'MSH' THEN list_prepend(fs, fl) ELSE fl END AS nf FROM hseg)
  CROSS JOIN LATERAL (SELECT unnest(range(1, len(nf) + 1)) AS j)
),
hrep AS (
  SELECT *, CAST(a AS INTEGER) AS rep_no, rl[a] AS rtext
  FROM (SELECT *, CASE WHEN lit THEN [ftext] ELSE {_split_esc('ftext', 'rs')} END AS rl FROM hfld)
  CROSS JOIN LATERAL (SELECT unnest(range(1, len(rl) + 1)) AS a)
),
hcomp AS (
  SELECT *, CAST(b AS INTEGER) AS comp_no, cl[b] AS ctext
  FROM (SELECT *, CASE WHEN lit THEN [rtext] ELSE {_split_esc('rtext', 'cs')} END AS cl FROM hrep)
  CROSS JOIN LATERAL (SELECT unnest(range(1, len(cl) + 1)) AS b)
),
hsub AS (
  SELECT *, CAST(c AS INTEGER) AS sub_no, sl[c] AS stext
  FROM (SELECT *, CASE WHEN lit THEN [ctext] ELSE {_split_esc('ctext', 'ss')} END AS sl FROM hcomp)
  CROSS JOIN LATERAL (SELECT unnest(range(1, len(sl) + 1)) AS c)
)"""

HL7_VALUES_SQL = f"""
WITH {_HL7_LEAVES}
SELECT msg_id, seg_no, seg_type, field_no, rep_no, comp_no, sub_no,
       CASE WHEN lit THEN stext ELSE {_unescape('stext')} END AS value
FROM hsub
"""

def _first_of(ids: dict) -> str:
    """Columns: the first non-empty decoded field of the first segment of each type, in order."""
    cols = []
    for name, picks in ids.items():
        parts = [f"nullif({_unescape(f'{t.lower()}_f[{n}]')}, '')" for t, n in picks]
        cols.append(f"coalesce({', '.join(parts)}) AS {name}")
    return ",\n       ".join(cols)


# Patient groups of escape-aware segments with their first present identifiers, PID before MRG.
HL7_PATIENT_INDEX_SQL = f"""
WITH {_HL7_ESCAPED_SEGMENTS},
g AS (
  SELECT *, sum(CASE WHEN seg_type IN {_in_list(H.PATIENT_STARTS)} THEN 1 ELSE 0 END)
              OVER (PARTITION BY rid ORDER BY seg_no ROWS UNBOUNDED PRECEDING) AS k
  FROM hseg
),
pg AS (
  SELECT rid, msg_id, k, any_value(fs) AS fs, any_value(cs) AS cs, any_value(rs) AS rs, any_value(es) AS es,
         any_value(ss) AS ss, arg_min(seg_type, seg_no) AS start_type,
         arg_min(fl, seg_no) FILTER (WHERE seg_type = 'PID') AS pid_f,
         arg_min(fl, seg_no) FILTER (WHERE seg_type = 'MRG') AS mrg_f
  FROM g WHERE k > 0 GROUP BY rid, msg_id, k
)
SELECT msg_id, CAST(k - 1 AS INTEGER) AS group_no, start_type,
       {_first_of({name: (("PID", p), ("MRG", m)) for name, (p, m) in H.PATIENT_IDS.items()})}
FROM pg
"""

# Visit groups (as in the visits job) over escape-aware segments, with PV1 then MRG visit ids.
HL7_VISIT_IDS_SQL = f"""
WITH {_HL7_ESCAPED_SEGMENTS},
hp2 AS (
  SELECT *, sum(CASE WHEN seg_type IN {_in_list(H.PATIENT_STARTS)} THEN 1 ELSE 0 END)
              OVER (PARTITION BY rid ORDER BY seg_no ROWS UNBOUNDED PRECEDING) AS k,
            max(CASE WHEN seg_type IN {_in_list(H.PATIENT_STARTS)} THEN 1 ELSE 0 END) OVER (PARTITION BY rid) AS has_pat
  FROM hseg
),
pat2 AS (
  SELECT rid, msg_id, CASE WHEN has_pat = 1 THEN k ELSE 1 END AS parent, seg_no, seg_type, fl AS fields
  FROM hp2 WHERE (has_pat = 1 AND k > 0) OR (has_pat = 0 AND seg_type <> 'MSH')
),{_child_groups("vis2", "pat2", "seg_type = 'PV1'")},
vg AS (
  SELECT v.rid, v.msg_id, v.g,
         arg_min(v.fields, v.seg_no) FILTER (WHERE v.seg_type = 'PV1') AS pv1_f,
         arg_min(v.fields, v.seg_no) FILTER (WHERE v.seg_type = 'MRG') AS mrg_f
  FROM vis2 v GROUP BY v.rid, v.msg_id, v.g
)
SELECT vg.msg_id, CAST(vg.g - 1 AS INTEGER) AS group_no,
       {_first_of({name: (("PV1", p), ("MRG", m)) for name, (p, m) in H.VISIT_IDS.items()})}
FROM vg JOIN hm ON hm.rid = vg.rid
"""

def _locate(locator: str) -> str:
    """SQL for one locator SEG|field[~rep][^comp[&sub]] over the first segment of its type."""
    seg, path = locator.split("|", 1)
    rep = comp = sub = None
    if "^" in path:
        path, comp = path.split("^", 1)
        if "&" in comp:
            comp, sub = comp.split("&", 1)
    if "~" in path:
        path, rep = path.split("~", 1)
    fields = f"{seg.lower()}_f"
    field = f"{fields}[{int(path)}]"
    if comp is None:
        return _unescape(field)
    text = f"({_split_esc(field, 'rs')})[{int(rep or 1)}]"
    text = f"({_split_esc(text, 'cs')})[{int(comp)}]"
    if sub is not None:
        text = f"({_split_esc(text, 'ss')})[{int(sub)}]"
    return _unescape(text)


# The registered locators read from the first segment of each type, values decoded.
HL7_SELECT_SQL = f"""
WITH {_HL7_ESCAPED_SEGMENTS},
sel AS (
  SELECT rid, msg_id, any_value(fs) AS fs, any_value(cs) AS cs, any_value(rs) AS rs, any_value(es) AS es,
         any_value(ss) AS ss,
         {", ".join(
             f"arg_min(CASE WHEN seg_type = 'MSH' THEN list_prepend(fs, fl) ELSE fl END, seg_no) "
             f"FILTER (WHERE seg_type = '{t}') AS {t.lower()}_f"
             for t in sorted({loc.split('|')[0] for loc in HP.SELECT_LOCATORS.values()}))}
  FROM hseg GROUP BY rid, msg_id
)
SELECT msg_id, {", ".join(f"{_locate(loc)} AS {name}" for name, loc in HP.SELECT_LOCATORS.items())}
FROM sel
"""

# Frames inside each chunk on its own: bytes are marked S (0x0B), E (0x1C) or x; cutting the marks
# at every E leaves pieces each ended by an E, and a piece holding an S frames the bytes after its
# last S.  The last piece has no end and frames nothing.
MLLP_MESSAGES_SQL = f"""
WITH c AS (
  SELECT row_number() OVER () AS rid, conn, seq, hex(value) AS hx FROM mllp_chunks WHERE value IS NOT NULL
), p AS (
  SELECT *, string_split(array_to_string(list_transform(range(length(hx) // 2),
              lambda i: CASE substr(hx, 2 * i + 1, 2) WHEN '0B' THEN 'S' WHEN '1C' THEN 'E' ELSE 'x' END), ''), 'E') AS pieces
  FROM c
), f AS (
  SELECT rid, conn, seq, hx, i, pieces[i] AS piece,
         CAST(coalesce(list_sum(list_transform(list_slice(pieces, 1, i - 1), lambda q: length(q) + 1)), 0) AS BIGINT) AS off,
         length(pieces[i]) - instr(reverse(pieces[i]), 'S') + 1 AS last_s
  FROM p CROSS JOIN LATERAL (SELECT unnest(range(1, len(pieces))) AS i)
  WHERE instr(pieces[i], 'S') > 0
)
SELECT conn, seq, CAST(row_number() OVER (PARTITION BY rid ORDER BY i) - 1 AS INTEGER) AS frame_no,
       {_utf8("unhex(substr(hx, 2 * (off + last_s) + 1, 2 * (length(piece) - last_s)))")} AS body
FROM f
"""

# Frames of each connection's byte stream: chunks joined in seq order, a repeated (conn, seq)
# once, then framed as above.
MLLP_REASSEMBLE_SQL = f"""
WITH u AS (
  SELECT conn, seq, any_value(value) AS value FROM mllp_chunks WHERE value IS NOT NULL GROUP BY conn, seq
), c AS (
  SELECT conn, string_agg(hex(value), '' ORDER BY seq) AS hx FROM u GROUP BY conn
), p AS (
  SELECT *, string_split(array_to_string(list_transform(range(length(hx) // 2),
              lambda i: CASE substr(hx, 2 * i + 1, 2) WHEN '0B' THEN 'S' WHEN '1C' THEN 'E' ELSE 'x' END), ''), 'E') AS pieces
  FROM c
), f AS (
  SELECT conn, hx, i, pieces[i] AS piece,
         CAST(coalesce(list_sum(list_transform(list_slice(pieces, 1, i - 1), lambda q: length(q) + 1)), 0) AS BIGINT) AS off,
         length(pieces[i]) - instr(reverse(pieces[i]), 'S') + 1 AS last_s
  FROM p CROSS JOIN LATERAL (SELECT unnest(range(1, len(pieces))) AS i)
  WHERE instr(pieces[i], 'S') > 0
)
SELECT conn, CAST(row_number() OVER (PARTITION BY conn ORDER BY i) - 1 AS BIGINT) AS frame_no,
       {_utf8("unhex(substr(hx, 2 * (off + last_s) + 1, 2 * (length(piece) - last_s)))")} AS body,
       CAST(length(piece) - last_s AS INTEGER) AS n_bytes
FROM f
"""

# Polls: a url's rows in time order, each attempt 1 starting a poll; a poll uses rows up to the
# first that is not a token error (a 200, or a failure naming no token problem), at most three.
_TOKEN_ERROR = (
    "coalesce(status <> 200 AND ("
    + " OR ".join(f"contains(lower(body), '{t}')" for t in MT.TOKEN_ERRORS)
    + "), false)"
)
HTTP_POLL_EVENTS_SQL = f"""
WITH n AS (
  SELECT url, fetched_at, attempt, status, body, {_TOKEN_ERROR} AS tok,
         row_number() OVER (PARTITION BY url ORDER BY fetched_at NULLS FIRST, attempt NULLS FIRST,
                                                      status NULLS FIRST, body NULLS FIRST) AS idx
  FROM http_fetches
), s AS (
  SELECT *, max(CASE WHEN attempt = 1 THEN idx END) OVER (PARTITION BY url ORDER BY idx ROWS UNBOUNDED PRECEDING) AS start_idx
  FROM n
), h AS (
  SELECT *, idx - start_idx + 1 AS pos FROM s WHERE start_idx IS NOT NULL AND idx - start_idx + 1 <= 3
), pol AS (
  SELECT url, start_idx, coalesce(min(pos) FILTER (WHERE NOT tok), max(pos)) AS attempts,
         max(pos) AS n
  FROM h GROUP BY url, start_idx
)
SELECT p.url, st.fetched_at AS started_at, CAST(least(p.attempts, p.n) AS INTEGER) AS attempts, l.status, l.body,
       coalesce((SELECT bool_or(e.tok) FROM h e WHERE e.url IS NOT DISTINCT FROM p.url AND e.start_idx = p.start_idx
                 AND e.pos < least(p.attempts, p.n)), false) AS token_renewed
FROM pol p
JOIN h st ON st.url IS NOT DISTINCT FROM p.url AND st.start_idx = p.start_idx AND st.pos = 1
JOIN h l ON l.url IS NOT DISTINCT FROM p.url AND l.start_idx = p.start_idx AND l.pos = least(p.attempts, p.n)
"""

# Kept publish/subscribe messages as one JSON object of string values: the attributes, then
# PublishTime (whole epoch milliseconds, sub-millisecond digits cut) and data (the decoded payload) winning over equal names;
# keys in code-point order.
PUBSUB_ENVELOPE_SQL = f"""
SELECT message_id,
       CAST(to_json(map_from_entries(list_sort(list_concat(
         list_filter(map_entries(coalesce(attributes, MAP {{}}::MAP(VARCHAR, VARCHAR))), lambda e: e.key NOT IN ('PublishTime', 'data')),
         [{{'key': 'PublishTime', 'value': CAST(CAST(floor(epoch_us(publish_time) / 1000) AS BIGINT) AS VARCHAR)}},
          {{'key': 'data', 'value': {_utf8('data')}}}])))) AS VARCHAR) AS event
FROM pubsub_messages
WHERE data IS NOT NULL AND octet_length(data) > 0
"""

def _xml_text(t: str) -> str:
    return f"replace(replace(replace({t}, '&', '&amp;'), '<', '&lt;'), '>', '&gt;')"


# Messages as XML: per segment its fields, per non-empty repetition an element holding the
# decoded text, or one child per non-empty component when there are several; MSH-1 and MSH-2
# literal.  Built bottom-up from the leaf tables: repetitions, then fields, segments, messages.
HL7_TO_XML_SQL = f"""
WITH {_HL7_LEAVES},
rx AS (
  SELECT rid, seg_no, field_no, rep_no, seg_type || '.' || field_no AS tag,
         CASE WHEN rtext = '' THEN '' ELSE '<' || tag || '>' || CASE
           WHEN len({_split_esc('rtext', 'cs')}) > 1 THEN array_to_string(list_transform({_split_esc('rtext', 'cs')},
                lambda c, j: CASE WHEN c = '' THEN '' ELSE '<' || tag || '.' || j || '>' || {_xml_text(_unescape('c'))}
                                  || '</' || tag || '.' || j || '>' END), '')
           ELSE {_xml_text(_unescape('rtext'))} END || '</' || tag || '>' END AS x
  FROM hrep WHERE NOT lit
),
fx AS (
  SELECT f.rid, f.seg_no, f.field_no,
         CASE WHEN f.ftext = '' THEN ''
              WHEN f.lit THEN '<' || f.seg_type || '.' || f.field_no || '>' || {_xml_text('f.ftext')} || '</' || f.seg_type || '.' || f.field_no || '>'
              ELSE (SELECT string_agg(r.x, '' ORDER BY r.rep_no) FROM rx r
                    WHERE r.rid = f.rid AND r.seg_no = f.seg_no AND r.field_no = f.field_no) END AS x
  FROM hfld f
),
sx AS (
  SELECT s.rid, s.msg_id, s.seg_no,
         '<' || s.seg_type || '>' || coalesce((SELECT string_agg(f.x, '' ORDER BY f.field_no) FROM fx f
                                               WHERE f.rid = s.rid AND f.seg_no = s.seg_no), '')
         || '</' || s.seg_type || '>' AS x
  FROM hseg s
)
SELECT msg_id, '<HL7Message>' || string_agg(x, '' ORDER BY seg_no) || '</HL7Message>' AS xml
FROM sx GROUP BY rid, msg_id
"""

def _joined_to_max(pairs: str, sep: str) -> str:
    """Texts of ``pairs`` (a list of {n, v}) at positions 1..max(n), missing ones empty, joined by ``sep``."""
    return (f"list_reduce(list_transform(range(1, list_max(list_transform({pairs}, lambda q: q.n)) + 1), "
            f"lambda i: coalesce(list_filter({pairs}, lambda q: q.n = i)[1].v, '')), lambda a, b: a || {sep} || b)")


# Messages rebuilt from their own leaves: one leaf per position (the least text of repeats), values
# re-escaped (escape character first), each level joined by its separator up to its highest
# position, MSH-1 and MSH-2 written literally, segments joined by CR.
HL7_ASSEMBLE_SQL = f"""
WITH {_HL7_LEAVES},
lv AS (
  SELECT msg_id, seg_no, field_no, rep_no, comp_no, sub_no, min(seg_type) AS seg_type,
         min(CASE WHEN lit THEN stext ELSE {_unescape('stext')} END) AS value
  FROM hsub GROUP BY msg_id, seg_no, field_no, rep_no, comp_no, sub_no
),
dl AS (
  SELECT msg_id, max(value) FILTER (WHERE seg_type = 'MSH' AND field_no = 1) AS fs,
         max(value) FILTER (WHERE seg_type = 'MSH' AND field_no = 2) AS enc
  FROM lv GROUP BY msg_id
),
d AS (
  SELECT msg_id, fs, substr(enc, 1, 1) AS cs, substr(enc, 2, 1) AS rs, substr(enc, 3, 1) AS es, substr(enc, 4, 1) AS ss
  FROM dl WHERE fs IS NOT NULL AND enc IS NOT NULL
),
e AS (
  SELECT lv.*, d.fs, d.cs, d.rs, d.es, d.ss,
         CASE WHEN lv.seg_type = 'MSH' AND lv.field_no = 2 THEN lv.value
              ELSE replace(replace(replace(replace(replace(lv.value, d.es, d.es || 'E' || d.es), d.fs, d.es || 'F' || d.es),
                                                   d.cs, d.es || 'S' || d.es), d.rs, d.es || 'R' || d.es), d.ss, d.es || 'T' || d.es) END AS t
  FROM lv JOIN d USING (msg_id)
  WHERE NOT (lv.seg_type = 'MSH' AND lv.field_no = 1)
),
c AS (
  SELECT msg_id, seg_no, field_no, rep_no, comp_no, any_value(seg_type) AS seg_type, any_value(fs) AS fs, any_value(cs) AS cs,
         any_value(rs) AS rs, {_joined_to_max("list({'n': sub_no, 'v': t})", "any_value(ss)")} AS t
  FROM e GROUP BY msg_id, seg_no, field_no, rep_no, comp_no
),
r AS (
  SELECT msg_id, seg_no, field_no, rep_no, any_value(seg_type) AS seg_type, any_value(fs) AS fs, any_value(rs) AS rs,
         {_joined_to_max("list({'n': comp_no, 'v': t})", "any_value(cs)")} AS t
  FROM c GROUP BY msg_id, seg_no, field_no, rep_no
),
f AS (
  SELECT msg_id, seg_no, field_no, any_value(seg_type) AS seg_type, any_value(fs) AS fs,
         {_joined_to_max("list({'n': rep_no, 'v': t})", "any_value(rs)")} AS t
  FROM r GROUP BY msg_id, seg_no, field_no
),
sg AS (
  SELECT msg_id, seg_no, any_value(seg_type) AS seg_type, any_value(fs) AS fs,
         list({{'n': CASE WHEN seg_type = 'MSH' THEN field_no - 1 ELSE field_no END, 'v': t}}) AS pairs
  FROM f GROUP BY msg_id, seg_no
)
SELECT msg_id, array_to_string(list(seg_type || fs || {_joined_to_max("pairs", "fs")} ORDER BY seg_no), chr(13)) AS body
FROM sg GROUP BY msg_id
"""

REFERENCE_SQL: dict[str, str] = {
    "bus_throughput_report": BUS_THROUGHPUT_REPORT_SQL,
    "throughput_windows": THROUGHPUT_WINDOWS_SQL,
    "loss_deltas": LOSS_DELTAS_SQL,
    "fetch_stats": FETCH_STATS_SQL,
    "drop_empty": DROP_EMPTY_SQL,
    "feed_routed_delivery": FEED_ROUTED_DELIVERY_SQL,
    "hl7_structure": HL7_STRUCTURE_SQL,
    "cdc_changes": CDC_CHANGES_SQL,
    "cdc_committed": CDC_COMMITTED_SQL,
    "cdc_uncommitted": CDC_UNCOMMITTED_SQL,
    "cdc_violations": CDC_VIOLATIONS_SQL,
    "cdc_transactions": CDC_TRANSACTIONS_SQL,
    "cdc_label_codes": CDC_LABEL_CODES_SQL,
    "cdc_capture": CDC_CAPTURE_SQL,
    "hl7_headers": HL7_HEADERS_SQL,
    "http_fetch_lines": HTTP_FETCH_LINES_SQL,
    "cdc_schemas": CDC_SCHEMAS_SQL,
    "hl7_segments": HL7_SEGMENTS_SQL,
    "filter_contains": FILTER_CONTAINS_SQL,
    "filter_starts_with": FILTER_STARTS_WITH_SQL,
    "filter_ends_with": FILTER_ENDS_WITH_SQL,
    "filter_regex": FILTER_REGEX_SQL,
    "split_token": SPLIT_TOKEN_SQL,
    "topic_text_decode": TOPIC_TEXT_DECODE_SQL,
    "decorate_text": DECORATE_TEXT_SQL,
    "route": ROUTE_SQL,
    "mllp_export": MLLP_EXPORT_SQL,
    "hl7_acks": HL7_ACKS_SQL,
    "bus_word_count_stream": BUS_WORD_COUNT_STREAM_SQL,
    "preview": PREVIEW_SQL,
    "csv_to_fields": CSV_TO_FIELDS_SQL,
    "csv_to_json": CSV_TO_JSON_SQL,
    "hl7_groups": HL7_GROUPS_SQL,
    "hl7_patients": HL7_PATIENTS_SQL,
    "hl7_visits": HL7_VISITS_SQL,
    "hl7_procedures": HL7_PROCEDURES_SQL,
    "hl7_guarantors": HL7_GUARANTORS_SQL,
    "hl7_insurances": HL7_INSURANCES_SQL,
    "hl7_orders": HL7_ORDERS_SQL,
    "hl7_trim_groups": HL7_TRIM_GROUPS_SQL,
    "pcap_records": PCAP_RECORDS_SQL,
    "packet_headers": PACKET_HEADERS_SQL,
    "filter_udp": FILTER_UDP_SQL,
    "radius_packets": RADIUS_PACKETS_SQL,
    "radius_attributes": RADIUS_ATTRIBUTES_SQL,
    "radius_to_csv": RADIUS_TO_CSV_SQL,
    "radius_filter": RADIUS_FILTER_SQL,
    "radius_reject_stats": RADIUS_REJECT_STATS_SQL,
    "radius_nas_traffic": RADIUS_NAS_TRAFFIC_SQL,
    "hl7_values": HL7_VALUES_SQL,
    "hl7_patient_index": HL7_PATIENT_INDEX_SQL,
    "hl7_visit_ids": HL7_VISIT_IDS_SQL,
    "hl7_select": HL7_SELECT_SQL,
    "mllp_messages": MLLP_MESSAGES_SQL,
    "mllp_reassemble": MLLP_REASSEMBLE_SQL,
    "mllp_stream_to_messages": MLLP_REASSEMBLE_SQL,
    "http_poll_events": HTTP_POLL_EVENTS_SQL,
    "pubsub_envelope": PUBSUB_ENVELOPE_SQL,
    "hl7_to_xml": HL7_TO_XML_SQL,
    "hl7_assemble": HL7_ASSEMBLE_SQL,
}
