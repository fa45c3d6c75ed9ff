"""End-to-end jobs of the form (spark, base_dir) -> DataFrame, with reference SQL beside them."""
