"""The core layer, with one cleaned row per vacancy, and the data marts built from it."""
