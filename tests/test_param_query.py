"""Bound query parameters match literally and never become query text."""

from sparkmart.plans import serving


def test_statuses_and_identifier_are_bound(spark, sf001):
    # A made-up hostile parameter value: it must only ever match as text.
    hostile = ("confirmed' OR '1'='1", "x) OR (1=1")
    assert serving.bookings_param_query(spark, sf001, statuses=hostile).count() == 0
    rows = serving.bookings_param_query(spark, sf001, columns=("booking_id",), statuses=("pending",))
    assert rows.columns == ["booking_id"] and rows.count() > 0
