"""Data mining on shop data: market basket analysis and duplicate account detection."""
