"""Reports over stored and cached execution plans."""
