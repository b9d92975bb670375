"""Query name to library job, for the queries that have reference SQL."""

from indicata.jobs import JOBS
from indicata.plans.sql import reference_sql

JOBS = {name: JOBS[name] for name in reference_sql()}
