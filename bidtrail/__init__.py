"""Spark jobs that measure the value of a referral partner's traffic to an auction house."""

from bidtrail.plans.study import Study
from bidtrail.session import build_session
from bidtrail.settings import PILOT, Settings

__all__ = ["PILOT", "Settings", "Study", "build_session"]
