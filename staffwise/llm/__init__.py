"""Training-data operators: near duplicates, chat examples, packing, filters, search."""
