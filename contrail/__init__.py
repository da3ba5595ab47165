"""contrail: airline on-time data as Spark DataFrame jobs.

Loads messy flight, airport, carrier and aircraft sources, keeps keyed
flight, airport and route tables, answers lookups and route reports, and
audits every load against its source.  Everything is expressed with the
DataFrame API so Catalyst plans it and executors do the work.
"""

__version__ = "0.1.0"
