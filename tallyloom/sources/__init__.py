"""Reading declared sources and storing tables."""
