"""DataFrame-to-DataFrame operators: cleaning, deduplication, RFM, funnels, cubes, reports."""
