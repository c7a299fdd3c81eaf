"""Storm-damage report intake and district summaries on Spark.

Delivered CSV reports and a typed app feed are parsed, cleaned, validated
and routed to valid and invalid tables; GeoJSON building footprints and
districts are loaded as layers; reports are placed in districts by polygon
containment and exported as GeoJSON.  Everything is DataFrame work that
Spark partitions and shuffles.
"""
