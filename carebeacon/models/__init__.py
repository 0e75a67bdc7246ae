"""Models trained on the linked records, using Spark for feature engineering, fitting and scoring."""
