"""tabloom: tabular analytics and machine learning on Spark DataFrames.

Profiles, cleans, encodes, rebalances, models, evaluates, clusters and
forecasts tables with Spark SQL, DataFrame plans and MLlib.  Stateless
operators are functions from DataFrame to DataFrame; learned steps fit small
state in one aggregate and replay it as column expressions or joins.
"""

from tabloom.session import checkpoint_dir, get_session

__all__ = ["get_session", "checkpoint_dir"]
