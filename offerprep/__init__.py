"""Turn supplier price lists into sourcing shortlists with Spark."""

from offerprep.options import Options
from offerprep.plans.run import SourcingRun
from offerprep.sources.inputs import InputError, Inputs

__all__ = ["InputError", "Inputs", "Options", "SourcingRun"]
