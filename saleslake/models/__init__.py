"""Models trained on sales data. Training and scoring both run as Spark jobs over the full dataset, without sampling."""
