"""claimrecon: reconcile group life-insurance claims on Apache Spark.

The library turns raw claim extracts into one claim register and labels every
claim with data-quality exceptions:

* ``plans.legacy``  - clean the legacy open, closed and historical reports,
  consolidate legacy payments and apply three override feeds.
* ``plans.cases``   - clean the case-system benefit extract, attach payments
  and manual payment sheets, roll riders up into their parent benefits.
* ``plans.ledger``  - the alternative case job that takes paid amounts from an
  external payment ledger and overlays member data.
* ``plans.bind``    - merge both systems into the 29-column claim register by
  field-level survivorship.
* ``plans.quality`` - two data-quality rule profiles and a frequency report.

Every operator is a ``DataFrame -> DataFrame`` function built from Spark SQL
expressions, so Catalyst plans and optimises the whole chain.
"""

__version__ = "0.1.0"
