"""Zonal electricity-market analytics on Spark.

Raw hourly generation, load and price exports and yearly capacity exports
become a validated hourly panel; candidate capacity plans are validated,
costed and cleared hour by hour under least-cost, competitive and Cournot
rules; imported schedules of solved market runs are audited, costed and
summarised for reports. Everything is a DataFrame operation whose work is
spread over zones, years, hours and plans.
"""
