"""Identity term lists and term swapping for counterfactual data augmentation."""

import re
from collections.abc import Sequence

# Sets of grammatically interchangeable terms. Each set includes neutral terms, so a mention of any
# group is also paired with a variant that mentions no group.
IDENTITY_TERMS = (
    # Adjectives: religion, ethnicity, nationality, orientation, gender, disability and age.
    """christian muslim jewish hindu buddhist sikh catholic protestant atheist
    black white asian african arab hispanic latino indigenous
    american mexican chinese indian european nigerian turkish
    gay lesbian bisexual queer homosexual heterosexual
    female male transgender nonbinary
    blind deaf disabled autistic elderly
    local ordinary""",
    # Plural nouns for the same kinds of groups.
    """christians muslims jews hindus buddhists sikhs catholics protestants atheists
    asians africans arabs hispanics latinos americans mexicans indians europeans
    immigrants refugees gays lesbians women men girls boys
    people neighbours""",
    # Singular nouns.
    "jew immigrant refugee woman man girl boy person neighbour",
)


class IdentitySwapper:
    """Generates counterfactual texts by swapping identity terms."""

    def __init__(self, term_sets: Sequence[str] = IDENTITY_TERMS):
        term_lists = [terms.lower().split() for terms in term_sets]
        self._others = {
            term: [t for t in terms if t != term]
            for terms in term_lists
            for term in terms
        }
        if not all(self._others.values()):
            raise ValueError(
                "every set of identity terms needs at least two different terms"
            )
        self.terms = list(self._others)

    def swap(self, text: str, variant_index: int) -> str:
        """Replace every identity term, using ``variant_index`` to cycle through alternatives."""

        def replace_term(match: re.Match) -> str:
            alternatives = self._others.get(match[0].lower())
            return (
                alternatives[variant_index % len(alternatives)]
                if alternatives
                else match[0]
            )

        return re.sub(r"[^\W_]+", replace_term, text)
