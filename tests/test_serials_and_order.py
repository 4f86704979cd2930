"""ART serial numbers per facility and start month, and register order."""

import datetime as dt

from carebook.plans.serials import art_serial, order_art_register


def test_art_serial_reference_case(spark):
    # facility 1 owns location 1; patient 501 started elsewhere and is a transfer
    starts = {6: "2004-07-01", 7: "2004-07-02", 8: "2005-07-03", 9: "2005-08-01", 501: "2005-08-02",
              502: "2005-08-03"}
    enr = spark.createDataFrame([(p, dt.datetime.fromisoformat(d)) for p, d in starts.items()],
                                "patient_id bigint, first_arv_date timestamp_ntz")
    status = spark.createDataFrame([(1, p, p == 501) for p in starts], "facility_id bigint, person_id bigint, transfer_in boolean")
    got = {r.person_id: r.serial for r in art_serial(status, enr).collect()}
    assert got == {6: "1", 7: "2", 8: "1", 9: "1", 501: "Transfer In", 502: "2"}


def test_order_puts_transfers_first_within_month(spark):
    rows = [(1, 10, dt.datetime(2005, 8, 1), False, "1"), (1, 11, dt.datetime(2005, 8, 2), True, "Transfer In"),
            (1, 12, dt.datetime(2005, 7, 3), False, "1"), (2, 13, dt.datetime(2005, 7, 3), False, "1")]
    df = spark.createDataFrame(rows, "facility_id bigint, person_id bigint, art_start_date timestamp_ntz, "
                                     "transfer_in boolean, serial string")
    got = {r.person_id: r.row_no for r in order_art_register(df).collect()}
    assert got == {12: 1, 11: 2, 10: 3, 13: 1}
