"""Reference SQL (DuckDB dialect) for the jobs on changed, deleted and corrected
deliveries, over the landed tables and ``redelivered_lines``."""

from warestar.plans.reference_sql import CORE_CTES, LOADED_RAW_CTES, STAGED_CTES, core_ctes
from warestar.specs import ENTITIES

_REDELIVERED = STAGED_CTES.replace("FROM staged_lines", "FROM redelivered_lines")


def _newest(source: str, entity: str) -> str:
    """The newest row of each key of ``entity``; ties go to the greatest row."""
    e = ENTITIES[entity]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["_loaded_at", *e.column_names])
    return (f"(SELECT * FROM {source} QUALIFY row_number() OVER "
            f"(PARTITION BY {', '.join(e.keys)} ORDER BY {order}) = 1)")


SALES_BY_NATION_YEAR_SQL = "WITH " + CORE_CTES + f"""
SELECT n_nationkey, n_name, year(o_orderdate)::INT AS order_year,
       count(DISTINCT l_orderkey) AS orders, count(*) AS lines, sum(l_quantity)::BIGINT AS quantity,
       sum(l_extendedprice * (1 - l_discount)) AS revenue
FROM core_lineitem
LEFT JOIN {_newest('core_orders', 'orders')} o ON l_orderkey = o_orderkey
LEFT JOIN {_newest('core_customer', 'customer')} c ON o_custkey = c_custkey
LEFT JOIN {_newest('core_nation', 'nation')} n ON c_nationkey = n_nationkey
GROUP BY ALL"""

_CUSTOMER = ", ".join(ENTITIES["customer"].column_names)
CUSTOMER_HISTORY_SQL = "WITH " + CORE_CTES + f""",
per_load AS (
  SELECT * FROM core_customer QUALIFY row_number() OVER (PARTITION BY c_custkey, _loaded_at
    ORDER BY {', '.join(c + ' DESC NULLS LAST' for c in ENTITIES['customer'].column_names)}) = 1
),
changes AS (
  SELECT *, lag(row({_CUSTOMER})::VARCHAR) OVER w IS NOT DISTINCT FROM row({_CUSTOMER})::VARCHAR AS same
  FROM per_load WINDOW w AS (PARTITION BY c_custkey ORDER BY _loaded_at)
)
SELECT {_CUSTOMER}, _loaded_at AS valid_from,
       lead(_loaded_at) OVER (PARTITION BY c_custkey ORDER BY _loaded_at) AS valid_to
FROM changes WHERE NOT same"""


def _numbered(entity: str) -> str:
    """RAW rows with their place among equal rows of the same action, and how many
    INSERT and DELETE rows have the same values."""
    values = ", ".join(ENTITIES[entity].column_names)
    return f"""numbered_{entity} AS (
  SELECT *, row_number() OVER (PARTITION BY change_action, {values}) AS place,
    count(*) FILTER (change_action = 'DELETE') OVER (PARTITION BY {values}) AS deletes,
    count(*) FILTER (change_action = 'INSERT') OVER (PARTITION BY {values}) AS inserts
  FROM raw_{entity}
),
kept_{entity} AS (SELECT * FROM numbered_{entity} WHERE change_action = 'INSERT' AND place > deletes)"""


APPLY_DELETES_SQL = ("WITH " + CORE_CTES + ",\n" + ",\n".join(map(_numbered, ENTITIES)) + ","
                     + core_ctes("after", "true", "kept") + "\n" + "\nUNION ALL ".join(
    f"SELECT '{e}' AS entity, (SELECT count(*) FROM core_{e}) AS core_before, "
    f"(SELECT count(*) FROM after_{e}) AS core_after, (SELECT count(*) FROM numbered_{e} "
    f"WHERE change_action = 'DELETE' AND place > inserts) AS unmatched_deletes" for e in ENTITIES))


def _update(table: str, entity: str, left_out: str) -> str:
    key = ENTITIES[entity].keys[0]
    old = f"(SELECT * EXCLUDE (_loaded_at{left_out}) FROM core_{entity})"
    new = f"(SELECT * EXCLUDE (_loaded_at{left_out}) FROM {_newest('now_' + entity, entity)})"
    known = f"(SELECT {key} FROM core_{entity})"
    return f"""SELECT '{table}' AS table_name, (SELECT count(*) FROM {old}) AS rows_before,
  (SELECT count(*) FROM {new}) AS rows_after,
  (SELECT count(*) FROM {new} WHERE {key} NOT IN {known}) AS added_keys,
  (SELECT count(*) FROM (FROM {new} EXCEPT FROM {old}) WHERE {key} IN {known}) AS changed_keys"""


UPDATE_CHANGED_DIMENSIONS_SQL = (
    "WITH " + _REDELIVERED + ",\n" + LOADED_RAW_CTES + ","
    + (core_ctes() + "," + core_ctes("now", "true", "all")).replace("loaded_at AS _loaded_at", "src_modified AS _loaded_at")
    + "\n" + "\nUNION ALL ".join([_update("dim_orders", "orders", ", o_custkey"),
                                  _update("dim_customer", "customer", ", c_nationkey"),
                                  _update("dim_supplier", "supplier", ", s_nationkey")]))


def _outcome(entity: str) -> str:
    keys = ENTITIES[entity].keys
    k2 = keys[1] if len(keys) > 1 else "NULL::BIGINT"

    def counts(source: str, file: str) -> str:
        return f"(SELECT {file} AS f, {keys[0]} AS k1, {k2} AS k2, count(*) AS n FROM {source} GROUP BY ALL)"

    def same(a: str, b: str) -> str:
        return " AND ".join(f"{a}.{c} IS NOT DISTINCT FROM {b}.{c}" for c in ("f", "k1", "k2"))

    return f"""SELECT '{entity}' AS entity, r.f AS src_file, r.k1 AS key_1, r.k2 AS key_2,
  r.n - coalesce(c.n, 0) AS quarantined_rows,
  CASE WHEN p.n > 0 THEN 'reaches_core' WHEN a.n > 0 THEN 'still_fails' ELSE 'not_redelivered' END AS outcome
FROM {counts(f"(FROM raw_{entity} WHERE change_action = 'INSERT')", 'src_file')} r
LEFT JOIN {counts('core_' + entity, '_loaded_at')} c ON {same('r', 'c')}
LEFT JOIN {counts('all_' + entity, 'src_file')} a ON {same('r', 'a')}
LEFT JOIN {counts('now_' + entity, '_loaded_at')} p ON {same('r', 'p')}
WHERE r.n > coalesce(c.n, 0)"""


QUARANTINE_REDELIVERY_CHECK_SQL = (
    "WITH " + _REDELIVERED + ",\n" + LOADED_RAW_CTES.replace("UNION ALL SELECT", "WHERE false UNION ALL SELECT") + ","
    + (core_ctes() + "," + core_ctes("now", "true", "all")).replace("loaded_at AS _loaded_at", "src_file AS _loaded_at")
    + "\n" + "\nUNION ALL ".join(map(_outcome, ENTITIES)))
