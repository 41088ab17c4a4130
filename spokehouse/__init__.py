"""Bike-share trip analytics on Spark: from monthly CSV deliveries to marts, checks and reports."""
