"""Rule-based and network-based fraud signals."""
