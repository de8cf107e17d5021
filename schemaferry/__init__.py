"""Extract, track and analyse the object definitions of a data warehouse with Spark."""
