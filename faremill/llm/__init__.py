"""Operations of a training-data pipeline over tables of documents, vectors and web pages."""
