"""Spark jobs for a pharmacy chain's click-and-collect shop.

The package turns the shop's relational snapshots (catalog, stock, accounts,
carts, orders), its JSON API request log and its guest-booking change feed
into catalog feeds, reports, audits and new table snapshots, as DataFrame
plans that scale with the tables.

Layout:

* ``sources``   -- declared schemas, typed loads, request-log parsing, publishing.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- DataFrame-in, DataFrame-out building blocks.
* ``plans``     -- runnable jobs ``(spark, location) -> DataFrame``.
* ``streaming`` -- Structured Streaming twins of the batch jobs.
"""
