"""Product rankings, market basket analysis and recommendations."""
