"""The admission and scholarship analyses, and runnable jobs built from them."""
