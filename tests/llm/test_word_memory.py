from revlens.llm.vocabulary import WordIds, ragged


def test_words_met_again_stay_remembered():
    encoded = []

    def encode(words):
        encoded.extend(words)
        return ragged([list(map(ord, w)) for w in words])

    memory = WordIds(encode, limit=40)
    for call in range(30):
        words = ["the", *(f"new{call}-{i}" for i in range(10)), "of", "the"]
        numbers = memory.number([words[:5], [], words[5:]])
        assert memory.table.take(numbers).flat.tolist() == [ord(c) for w in words for c in w]
        assert len(memory) <= 40 + 12
    assert encoded.count("the") == encoded.count("of") == 1
