"""Credit-risk features, cross-validation, blending and tuning on PySpark."""
