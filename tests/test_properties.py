"""Generated landed alerts: the cleaning flow agrees with its reference SQL.

Values come from small pools so that ties on publication and scrape time,
shared map cells, repeated rows, blanks and malformed times are frequent.
"""

from __future__ import annotations

import duckdb
import pyarrow as pa
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from roadlens.operators import cleaning, reports
from roadlens.plans.reference_sql import reference_sql

from .helpers import multiset

TEXT = st.sampled_from([None, "", " ", "Centro", "CENTRO", "Ñuñoa", "Ñuñoa", "a,b", 'x"y'])
TYPE = st.sampled_from([None, "", "ACCIDENT", "accident", "HAZARD", " hazard"])
COORD = st.sampled_from([None, -33.4401, -33.4409, -33.4501, -70.6501, 181.0, -90.0, float("nan")])
TIME = st.sampled_from([None, "", "2025-04-20T07:00:00", "2025-04-20T07:00:00.5", "2025-04-20T08:59:59.999999",
                        "2025-04-21T07:10:00.000001", "yesterday", "2026"])
ROW = st.tuples(
    st.sampled_from([None, "", "u1", "u2", "u3", "U1"]), TEXT, TEXT, TEXT, TYPE, TEXT,
    COORD, COORD, st.sampled_from([None, 0, 1000, 2000]), TIME,
)


def _landed(rows):
    return [(u, co, ci, st_, ty, sub, None if (x is None and y is None) else {"x": x, "y": y},
             p, 5, "Z", sc) for (u, co, ci, st_, ty, sub, x, y, p, sc) in rows]


JAM_ROW = st.tuples(
    st.sampled_from([None, "", "101", "102", "103"]),
    st.sampled_from([None, -1, 0, 3]), TEXT,
    st.sampled_from([None, -50, 0, 500]), st.sampled_from([None, 0.0, -1.0, 2.5, float("nan")]),
    TEXT, TEXT, st.sampled_from([None, "", "SMALL", "small", "LARGE"]),
    st.sampled_from([None, [], [(-70.651, -33.441)], [(-70.659, -33.449), (0.0, 0.0)], [(None, -33.4)]]),
    st.sampled_from([None, 1000, 2000]), TIME,
)


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(JAM_ROW, min_size=1, max_size=40))
def test_clean_jams_agree_with_reference_sql(spark, rows):
    from roadlens.schemas import JAM_LANDED_SCHEMA
    from roadlens.sources.tables import flatten_jams

    landed = [(u, sev, co, ln, sp, ci, stt, ty,
               None if line is None else [{"x": x, "y": y} for x, y in line], p, "Z", sc)
              for (u, sev, co, ln, sp, ci, stt, ty, line, p, sc) in rows]
    df = spark.createDataFrame(landed, JAM_LANDED_SCHEMA)
    point = pa.struct([("x", pa.float64()), ("y", pa.float64())])
    arrow = pa.Table.from_pylist(
        [dict(zip(JAM_LANDED_SCHEMA.fieldNames(), r)) for r in landed],
        schema=pa.schema([
            ("uuid", pa.string()), ("severity", pa.int32()), ("country", pa.string()), ("length", pa.int32()),
            ("speed", pa.float64()), ("city", pa.string()), ("street", pa.string()), ("type", pa.string()),
            ("line", pa.list_(point)), ("pub_millis", pa.int64()), ("zone", pa.string()), ("scraped_at", pa.string()),
        ]),
    )
    con = duckdb.connect()
    con.register("jams_landed", arrow)
    clean = cleaning.clean_jams(flatten_jams(df))
    assert multiset(clean.collect()) == multiset(con.execute(reference_sql("clean_jams")).fetchall())
    assert multiset(reports.jams_by_city(clean).collect()) == multiset(
        con.execute(reference_sql("jams_by_city")).fetchall())
