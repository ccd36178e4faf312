"""Replays against call-by-call Python models."""

import pytest

from slotmart.operators.replay import replay_marketplace
from slotmart.plans import replay
from slotmart.plans.marketplace import COMMISSION_ARGS, MARKETPLACE, ORDER_ARGS, PAYMENT_ARGS, REVIEW_ARGS
from slotmart.schemas import MARKETPLACE_CALLS
from slotmart.sources.calls import distinct_calls, read_calls
from slotmart.sources.tables import read_db
from tests.replay_model import marketplace


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_marketplace_replay_matches_model(spark, request, folder):
    root = request.getfixturevalue(folder)
    got = {
        r.CallID: (r.CallType, r.Accepted, r.Reason, r.OrderID, r.OrderItemID, r.PaymentID,
                   r.ReviewID, r.CommissionID)
        for r in replay.marketplace_call_replay(spark, root).collect()
    }
    want = marketplace(root)
    assert len(got) == len(want)
    bad = [(k, got[k], want[k]) for k in want if got.get(k) != want[k]]
    assert not bad, bad[:5]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_clinic_replay_matches_model(spark, request, folder):
    from tests.replay_model import clinic

    root = request.getfixturevalue(folder)
    got = {
        r.CallID: (r.CallType, r.Accepted, r.Reason, r.SlotID, r.AppointmentID, r.TreatmentID,
                   r.BillID)
        for r in replay.clinic_call_replay(spark, root).collect()
    }
    want = clinic(root)
    assert len(got) == len(want)
    bad = [(k, got[k], want[k]) for k in want if got.get(k) != want[k]]
    assert not bad, bad[:5]


def test_outcomes_are_not_joined_to_their_calls_again(spark, odd):
    db = read_db(spark, odd, MARKETPLACE)
    args = {*ORDER_ARGS, *PAYMENT_ARGS, *REVIEW_ARGS, *COMMISSION_ARGS}
    calls = distinct_calls(read_calls(spark, odd), MARKETPLACE_CALLS, sorted(args))
    plan = replay_marketplace(calls, db).outcomes._jdf.queryExecution().optimizedPlan().toString()
    # One small table of offsets for each of the four kinds of call.
    assert plan.count("Join ") == 4
