"""Copy a snapshot and inject synthetic data quality issues, far more than the sample contains."""

from pathlib import Path

import duckdb

from tests.support.compare import TABLES

# ``hit(id, salt, n)`` samples about one in n rows, and ``wide`` scales IDs beyond 32 bits.
_MACROS = """
CREATE MACRO hit(id, salt, n) AS hash(id::VARCHAR || salt) % n = 0;
CREATE MACRO wide(id) AS id * 5000000000 + twin;
"""
_CORRUPTION_SQL = {
    "ledger": """
        SELECT * EXCLUDE (twin) REPLACE (
          wide(seq) AS seq,
          if(hit(seq, 'a', 4), date::DATE::TIMESTAMP, date) AS date,
          if(hit(ticker, 'b', 6) AND hit(seq, 'b', 3), 'Sell', type) AS type,
          if(hit(seq, 'c', 900), 'Shared 𝒩' || seq % 9, security_name) AS security_name,
          CASE WHEN NOT hit(ticker, 'd', 5) OR NOT hit(seq, 'd', 9) THEN currency
               WHEN seq % 3 > 0 THEN ['SGD', 'HKD'][seq % 3] END AS currency,
          CASE WHEN hit(seq, 'e', 60) THEN NULL WHEN hit(ticker, 'b', 6) THEN seq % 4 / 10
               ELSE quantity END AS quantity,
          if(hit(seq, 'f', 40), [NULL, 0, -price][1 + seq % 3], price) AS price,
          if(hit(seq, 'g', 40), [NULL, -fees][1 + seq % 2], fees) AS fees,
          if(hit(seq, 'h', 30), [NULL, ''][1 + seq % 2], account) AS account)
        FROM ledger, range(2) t(twin) WHERE twin = 0 OR (type <> 'Sell' AND hit(seq, 'i', 15))""",
    "ledger_raw": """
        SELECT * EXCLUDE (twin) REPLACE (
          wide(row_id) AS row_id,
          if(hit(row_id, 'a', 5), exported_at - INTERVAL 1 MICROSECOND, exported_at) AS exported_at,
          if(hit(row_id, 'b', 50), '3/12/2023 2:30:0', date) AS date,
          if(hit(row_id, 'c', 30), [NULL, '', ' '][1 + row_id % 3], currency) AS currency,
          if(hit(row_id, 'd', 30), [NULL, '-0', '0.0', '1e400'][1 + row_id % 4], fees) AS fees)
        FROM ledger_raw, range(2) t(twin) WHERE twin = 0 OR hit(row_id, 'e', 15)""",
    "chart_payloads": """
        SELECT * EXCLUDE (twin, copy) REPLACE (
          wide(payload_id) AS payload_id,
          if(hit(payload_id, 'a', 3), fetched_at::DATE::TIMESTAMP, fetched_at) AS fetched_at,
          CASE hash(wide(payload_id)) % 30
            WHEN 0 THEN body || '}' WHEN 1 THEN replace(body, '"currency"', '"other"')
            WHEN 2 THEN replace(body, '"post"', '"other"')
            WHEN 3 THEN replace(body, '"close":[', '"close":[null,null,null,null,null,')
            WHEN 4 THEN replace(body, '"symbol":"', '"symbol":"ALIAS","other":"')
            ELSE body END AS body)
        FROM chart_payloads, range(2) t(twin), range(2) c(copy)
        WHERE (twin = 0 OR hit(payload_id, 'b', 9)) AND (copy = 0 OR hit(payload_id, 'c', 9))""",
    "eod_prices": """
        SELECT * EXCLUDE (twin) REPLACE (
          wide(bar_id) AS bar_id,
          if(hit(wide(bar_id), 'a', 40), [NULL, 0, -close][1 + bar_id % 3],
             if(hit(metadata.symbol, 'a', 25), 7, close * (1 + twin / 100))) AS close,
          if(hit(bar_id, 'b', 40), NULL, high) AS high,
          struct_update(metadata, symbol := if(hit(bar_id, 'c', 60), NULL, metadata.symbol),
                        currency := if(hit(bar_id, 'd', 60), NULL, metadata.currency)) AS metadata)
        FROM eod_prices, range(2) t(twin)
        WHERE (twin = 0 OR hit(bar_id, 'e', 10))
          AND NOT (metadata.symbol = 'HKD/SGD' AND timestamp < '2023-04-01')""",
    "securities": """
        SELECT * EXCLUDE (twin) REPLACE (
          wide(sec_ik) AS sec_ik, if(twin = 1, NULL, exchange_name) AS exchange_name)
        FROM securities, range(2) t(twin)
        WHERE NOT hit(sec_ik, 'a', 5) AND (twin = 0 OR hit(sec_ik, 'b', 5))""",
    "refresh_requests": "FROM refresh_requests",
}


def write_dirty_copy(source_dir: str, output_dir: Path) -> str:
    """Write the corrupted tables in pseudorandom row order and return the output directory."""
    with duckdb.connect() as connection:
        connection.execute(_MACROS)
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table} AS FROM '{source_dir}/{table}.parquet'"
            )
            query = f"FROM ({_CORRUPTION_SQL[table]}) damaged ORDER BY hash(damaged)"
            connection.execute(f"COPY ({query}) TO '{output_dir}/{table}.parquet'")
    return str(output_dir)
