"""Spark ML jobs over the report and post tables: post sentiment, county case forecasts,
county curve clusters and epidemic wave segmentation."""
