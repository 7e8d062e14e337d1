"""Market basket analysis. Orders of every size are included, and all counts are exact."""
