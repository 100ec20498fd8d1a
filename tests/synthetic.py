"""Small input tables with a planted weekly signal, made up for the tests."""

import datetime as dt
import math

START = dt.date(2010, 2, 5)
HOLIDAY_WEEKS = (6, 36, 47, 52)


def planted_tables(spark, folder, stores=5, depts=4, weeks=156):
    """Write store_sales, store_features and store_info parquet tables to ``folder``.

    Weekly_Sales = 1000*Store + 300*Dept + 400*sin(2*pi*i/52) + 500*holiday.
    """
    loaded = dt.datetime(2012, 12, 31, 6, 0, 0)
    sales, feats = [], []
    for s in range(1, stores + 1):
        for i in range(weeks):
            d = START + dt.timedelta(weeks=i)
            hol = d.isocalendar()[1] in HOLIDAY_WEEKS
            feats.append((s, d, 50.0 + 20 * math.sin(2 * math.pi * i / 52), 3.0 + 0.01 * i,
                          10.0, 1.0, 2.0, 3.0, 4.0, f" {200 + 0.1 * i:.3f}", "7.5", hol))
            for p in range(1, depts + 1):
                y = 1000 * s + 300 * p + 400 * math.sin(2 * math.pi * i / 52) + 500 * hol
                sales.append((s, p, d, round(y, 2), "TRUE" if hol else "FALSE",
                              loaded + dt.timedelta(minutes=i), f"landing/week={d}/store={s}.csv"))
    info = [(s, "ABC"[s % 3], 100000 + s, dt.datetime(2010, 1, 1)) for s in range(1, stores + 1)]
    spark.createDataFrame(sales, "Store long, Dept int, Date date, Weekly_Sales double, IsHoliday string, "
                                 "loaded_at timestamp, source_file string").write.parquet(f"{folder}/store_sales.parquet")
    spark.createDataFrame(feats, "Store long, Date date, Temperature double, Fuel_Price double, "
                                 "MarkDown1 double, MarkDown2 double, MarkDown3 double, MarkDown4 double, "
                                 "MarkDown5 double, CPI string, Unemployment string, IsHoliday boolean"
                          ).write.parquet(f"{folder}/store_features.parquet")
    spark.createDataFrame(info, "Store long, Type string, Size long, updated_at timestamp"
                          ).write.parquet(f"{folder}/store_info.parquet")
    return folder
