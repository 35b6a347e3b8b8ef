"""Small logs that the tests build."""

import datetime as dt

from logfold.sources import ENVELOPE, ENVELOPE_WITH_HEADERS

T0 = dt.datetime(2021, 3, 8, 9, 0, 0)


def make_log(spark, rows, topic="t", headers=False):
    """A log from (offset, key, value[, partition[, headers]]) tuples; str is UTF-8 encoded."""

    def enc(v):
        return v.encode("utf-8") if isinstance(v, str) else v

    out = []
    for r in rows:
        offset, key, value = r[0], r[1], r[2]
        part = r[3] if len(r) > 3 else 0
        rec = (enc(key), enc(value), topic, part, offset, T0 + dt.timedelta(seconds=offset))
        if headers:
            rec = rec + (r[4] if len(r) > 4 else None,)
        out.append(rec)
    return spark.createDataFrame(out, ENVELOPE_WITH_HEADERS if headers else ENVELOPE)
