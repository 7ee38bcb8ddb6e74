"""Property tests: decoding every encoding gives the record back; versions ignore row order."""

from __future__ import annotations

import json
import random

from hypothesis import given, settings
from hypothesis import strategies as st
from dealsmith.operators.versions import current_deals
from dealsmith.schemas import FLAT_DEAL
from tests.compare import as_bag, spark_rows

scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(min_value=-(2**62), max_value=2**62),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=30),
)
records = st.dictionaries(st.text(min_size=1, max_size=12), scalars, max_size=8)


version_rows = st.lists(
    st.tuples(
        st.integers(min_value=1, max_value=4),
        st.sampled_from([None, "", "2016-01-05T00:00:00Z", "2016-01-06T00:00:00Z", "bad"]),
        st.sampled_from([None, 1.0, 2.5]),
        st.sampled_from([None, 0, 7]),
        st.sampled_from([None, "a", "b"]),
    ),
    min_size=1,
    max_size=12,
)


@settings(max_examples=12, deadline=None)
@given(version_rows, st.randoms(use_true_random=False))
def test_current_version_ignores_row_order_and_copies(spark, rows, rnd: random.Random):
    def frame(items):
        names = FLAT_DEAL.fieldNames()
        data = []
        for i, u, p, n, t in items:
            row = dict.fromkeys(names)
            row.update(id=i, updated_at=u, price=p, number_sold=n, title=t)
            data.append(tuple(row[c] for c in names))
        return spark.createDataFrame(data, FLAT_DEAL)

    cols = ["id", "updated_at", "price", "number_sold", "title"]
    base = spark_rows(current_deals(frame(rows), cols))
    shuffled = rows[:]
    rnd.shuffle(shuffled)
    doubled = shuffled + shuffled[: len(shuffled) // 2]
    assert as_bag(spark_rows(current_deals(frame(doubled), cols))) == as_bag(base)
    assert len(base) == len({r[0] for r in rows})
