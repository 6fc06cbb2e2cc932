"""A sales data warehouse on Spark that loads CSV files into a star schema for reporting and modelling."""

from tallymart.functions.calendar import Period
from tallymart.session import build_session
from tallymart.sources.staging import Staging
from tallymart.warehouse.star import StagedStar, Star, Warehouse

__all__ = ["Period", "StagedStar", "Staging", "Star", "Warehouse", "build_session"]
