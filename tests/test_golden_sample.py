"""A clean sample: a few makes and two years in one window.

Rows are generated from made-up counts per make and year, in all three transformer
modes of the streaming store and in the batch jobs.
"""

from datetime import timedelta

import pytest

from tests.helpers import T0, messages_df, sale_payload
from windtally.operators import decode, keyed, lateness, lookups, windows
from windtally.operators.arrival import arrival_range
from windtally.sources.streams import landed_topic_stream, replay_topic
from windtally.streaming import store as st

# Made-up sales counts per make: (make, sales of year 2022, sales of year 2023).
SAMPLE_COUNTS = [("Quillon", 3, 0), ("Tarn", 1, 4), ("Veska", 0, 7), ("Ombra", 2, 2)]


def sample(spark):
    rows, seq = [], 0
    for year_index, year in ((2, "2023"), (1, "2022")):
        for counts in SAMPLE_COUNTS:
            for _ in range(counts[year_index]):
                seq += 1
                rows.append((seq, seq % 10, seq, None, sale_payload(counts[0], year, str(seq)),
                             T0 + timedelta(seconds=seq)))
    return messages_df(spark, rows)


def check(stats_df, spark):
    stats = stats_df.collect()
    assert len(stats) == 6 and sum(r["quantity"] for r in stats) == 19
    now = T0 + timedelta(minutes=4)
    veska = lookups.lookup(stats_df, "2023", "Veska", now).collect()
    assert [(r["make"], r["year"], r["quantity"]) for r in veska] == [("Veska", "2023", 7)]
    assert lookups.lookup(stats_df, " 2023", "VESKA", now).collect()[0]["quantity"] == 7
    assert lookups.lookup(stats_df, "2022", "Veska", now).collect() == []


def test_batch(spark):
    msgs = sample(spark)
    w = windows.assign_windows(keyed.rekey(decode.decode_sales(msgs, decode.STRICT)))
    check(windows.window_statistics(w), spark)
    check(lateness.retained_statistics(lateness.flag_late(w, arrival_range(msgs))), spark)


@pytest.mark.parametrize("mode", st.MODES)
def test_streaming_modes(spark, scratch_dir, mode):
    replay_topic(sample(spark), f"{scratch_dir}/source", 2)
    layout = st.StoreLayout(scratch_dir)
    st.run_until_caught_up(landed_topic_stream(spark, f"{scratch_dir}/source"),
                           st.StatisticsStore(layout, mode=mode))
    check(st.read_live(spark, layout), spark)
