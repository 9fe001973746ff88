"""Jobs over a folder of ticketing tables: ``job(spark, base_dir) -> DataFrame``."""
