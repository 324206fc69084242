"""The live order-stream consumer and the batch evaluation of its schedule."""
