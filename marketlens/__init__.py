"""PySpark analytics for property listings and in-game purchases."""
