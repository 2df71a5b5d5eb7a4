"""basketry: retail invoice-line analytics on Spark.

Every operator is a plain ``DataFrame -> DataFrame`` function built from
Spark SQL expressions, so the same code runs in a notebook on a laptop or as a
batch job on a cluster.  Modules:

* ``sources``    - read the raw export with a declared schema and type it.
* ``functions``  - column expressions shared by the operators (time parsing,
  whole-day differences, half-even rounding, sales value).
* ``operators``  - the analytics: date window, customer, product, country,
  returns, profit, feedback, RFM, distributions and k-means segmentation.
* ``plans``      - batch jobs that run a group of operators and write tables.
* ``streaming``  - Structured Streaming versions of the running counts.
"""

__version__ = "0.1.0"
