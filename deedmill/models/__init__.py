"""Price indexes, predictions, market segmentation and entity resolution for complexes."""
